"""Small tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallycast.sources.tables import SCHEMAS, table_path

UNIX_EPOCH = datetime(1970, 1, 1)
BASE_TIME = datetime(2024, 3, 5, 19)
# A pre-epoch timestamp, and one that falls in the DST gap of the test session's time zone.
EDGE_CASE_TIMES = [
    datetime(1969, 12, 31, 23, 59, 58, 500_000),
    datetime(2024, 3, 10, 2, 30, 0, 1),
]

EDGE_CASE_BODIES = [
    None,
    b"",
    b"   ",
    b" a  b  ",
    b"a \n",
    b"a\tb\r\nc A a, (x,1) x,y",
    b"head\n(tail,7)\n\n(last",
    b"\xef\xbb\xbfmark no\xc2\xa0break \xef\xbf\xbd",
    b"a\xffb \xe2\x82 \xed\xa0\x80 \xf0\x9f\x98",
    "é é ～ \U0001f600   \x00".encode(),
]
EDGE_CASE_FIELDS = [
    *(
        b" ",
        b"NA",
        b"1,5",
        b"\xff2",
        b"NaN",
        b"Infinity",
        b"-Infinity",
        b" 7\n",
        b"+5",
        b".5",
    ),
    *(
        b"5.",
        b"007",
        b"1e3",
        b"-1",
        b"-0.0",
        b"4e-4",
        b"2e23",
        b"-1e300",
        b"1709600000",
    ),
]
SENSORS = ["north", "North", "south ", "", None]


def write_tables(output_dir: Path, sample_dir: str, **tables: list[dict]) -> str:
    """Write the given tables, copy the sample model weights, and write all other tables empty."""
    for name in SCHEMAS:
        source = table_path(sample_dir, name)
        target = table_path(str(output_dir), name)
        if name == "model_weights":
            shutil.copyfile(source, target)
        else:
            schema = pq.read_schema(source)
            pq.write_table(pa.Table.from_pylist(tables.get(name, []), schema), target)
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, sample_dir: str, seed: int = 0) -> str:
    rng = random.Random(seed)
    texts = [
        body if body is None else body.decode(errors="replace")
        for body in EDGE_CASE_BODIES * 2
    ]
    return write_tables(
        output_dir,
        sample_dir,
        flow_records=_duplicate_and_shuffle(_generate_flow_records(rng), rng),
        queue_messages=_duplicate_and_shuffle(_generate_queue_messages(rng), rng),
        sensor_readings=_duplicate_and_shuffle(_generate_sensor_readings(rng), rng),
        documents=[
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
        ],
        sensors=_rows(
            "sensor road capacity model_name",
            ("north", "ring", 90, "deep"),
            ("North", None, -1000, "Deep"),
            ("south", "unknown", 1, "compact"),
            ("", "unknown", None, "compact"),
        ),
        app_settings=_rows(
            "app_name topic channel batch_seconds output_folder",
            ("first", "posts", "counter", 7, "../outside"),
            ("second/[*]", "posts", "archive", 10**12, "../outside"),
            ("", "Posts", "counter", 1, ""),
            ("idle", "nothing", "counter", 1, "/idle"),
            ("rival", "logs", "counter", 1, "logs"),
            ("broken rival", "logs", "counter", 0, "logs"),
            ("blank", None, None, None, None),
        ),
    )


def _rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def _duplicate_and_shuffle(rows: list[dict], rng: random.Random) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 50
    rng.shuffle(rows)
    return rows


def _generate_queue_messages(rng: random.Random) -> list[dict]:
    rows = []
    vocabulary = [f"w{i}" for i in range(40)]
    for message_id in range(-5, 120):
        topic = rng.choice(["posts", "posts", "posts", "Posts", "logs"])
        sent = BASE_TIME + timedelta(
            seconds=rng.choice([0, 59.999999, 600, 3599, 3600, 4300])
        )
        sent = rng.choice(EDGE_CASE_TIMES) if message_id % 20 == 0 else sent
        for channel in rng.sample(
            ["counter", "archive", "pager"], rng.choice([1, 2, 3, 3])
        ):
            for attempt in rng.sample([1, 2, 5], rng.choice([1, 1, 2, 3])):
                published = sent + timedelta(seconds=rng.choice([0, 0, 1]))
                received = published + timedelta(
                    seconds=rng.choice([-3, 0, 0.25, 60.5, 120, 700])
                )
                normal_body = " ".join(rng.choices(vocabulary, k=8)).encode()
                body = (
                    rng.choice(EDGE_CASE_BODIES) if rng.random() < 0.4 else normal_body
                )
                rows.append(
                    (message_id, topic, channel, attempt, published, received, body)
                )
    return _rows(
        "message_id topic channel attempt published_at received_at body", *rows
    )


def _generate_payloads(rng: random.Random, frame_time: float) -> list[bytes | None]:
    """Generate one frame, occasionally malformed, split across one or more record payloads."""
    base_flow = rng.choice([20, 90, 130, 400])
    fields = [b"%d" % (base_flow + rng.randint(-9, 9)) for _ in range(12)]
    fields += [rng.choice([b"0", b"%d.5" % base_flow]), repr(frame_time).encode()]
    if rng.random() < 0.2:
        fields[rng.randrange(14)] = rng.choice(EDGE_CASE_FIELDS)
    if rng.random() < 0.05:
        return [b";".join(fields * 3)]
    splits = sorted(rng.sample(range(1, 14), rng.choice([0, 0, 0, 0, 1, 2, 13])))
    payloads = [
        b";".join(fields[start:end]) for start, end in zip([0, *splits], [*splits, 14])
    ]
    payloads[0] = rng.choice([b"%s", b"%s", b";%s;;"]) % payloads[0]
    if rng.random() < 0.1:
        payloads.insert(1, rng.choice([None, b"", b";"]))
    return payloads


def _generate_flow_records(rng: random.Random) -> list[dict]:
    rows = [("flows", 9, offset, BASE_TIME, None, b";") for offset in (3, 4)]
    rows.append(("flows", 8, 2**63 - 1, EDGE_CASE_TIMES[0], "north", b"1;NA;3"))
    partial_frames = {30: b"1;2;3", 37: b";".join([b"4"] * 11), 85: b"5"}
    for topic, partition, offset, offset_steps in [
        ("flows", 0, 2**40 - 50, [1, 1, 2]),
        ("flows", 1, -9000, [1, 700, 5000]),
        ("flows", 2**33, 0, [1, 1, 2**25]),
        ("flows_test", 0, 2**40 - 50, [1]),
    ]:
        for slot in range(90):
            slot_time = BASE_TIME + timedelta(minutes=5 * slot)
            frame_time = (slot_time - UNIX_EPOCH).total_seconds() - rng.choice(
                [0, 0, 0, 0.25, 7200]
            )
            sensor = rng.choice(SENSORS) if partition else "north"
            payloads = _generate_payloads(rng, frame_time) * rng.choice([1] * 9 + [2])
            for payload in [*payloads, *filter(None, [partial_frames.get(slot)])]:
                logged = slot_time + timedelta(seconds=rng.choice([0, 0.5, 1]))
                if rng.random() < 0.1 or slot < 2:
                    logged = rng.choice(
                        [*EDGE_CASE_TIMES, logged - timedelta(days=rng.randint(1, 2))]
                    )
                offset += rng.choice(offset_steps)
                rows.append((topic, partition, offset, logged, sensor, payload))
    return _rows("topic partition_id record_offset logged_at sensor payload", *rows)


def _generate_sensor_readings(rng: random.Random) -> list[dict]:
    rows = []
    for sensor, start, n_slots in [
        ("north", BASE_TIME, 95),
        ("north", BASE_TIME + timedelta(seconds=0.5), 20),
        ("North", BASE_TIME - timedelta(days=1), 380),
        ("", BASE_TIME + timedelta(hours=5), 30),
        ("old", EDGE_CASE_TIMES[0] - timedelta(hours=2), 40),
        ("still", BASE_TIME, 80),
        ("stuck", BASE_TIME + timedelta(hours=15), 50),
    ]:
        for slot in range(n_slots):
            slot_end = start + timedelta(minutes=5 * slot)
            for _ in range(rng.choices([0, 1, 2, 3], [1, 60, 10, 5])[0]):
                varying_flow = rng.choices([90, 900], [30, 1])[0] + slot % 17
                flow = {"still": 0, "stuck": 41}.get(sensor, varying_flow)
                flow = rng.choice([None, -1]) if rng.random() < 0.02 else flow
                reported = slot_end + timedelta(hours=rng.choice([0, 0, 30]))
                rows.append((len(rows), sensor, slot_end, flow, reported))
    return _rows("reading_id sensor slot_end flow reported_at", *rows)
