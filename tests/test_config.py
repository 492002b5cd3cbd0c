from datetime import datetime
from pathlib import Path

import pytest

from tallycast.config import ConfigError, ForecastConfig, WordCountConfig

EXAMPLES = Path(__file__).parents[1] / "examples"
FORECAST_TOML = (EXAMPLES / "forecast.toml").read_text()


@pytest.mark.parametrize(
    "kind, name", [(WordCountConfig, "word_count"), (ForecastConfig, "forecast")]
)
def test_example_configs_round_trip_through_save_and_load(spark, folder, kind, name):
    config = kind.load(spark, str(EXAMPLES / f"{name}.toml"))
    assert kind.load(spark, config.save(spark, f"{folder}/saved.json")) == config


def test_converts_timestamps_to_utc():
    config = ForecastConfig.parse(FORECAST_TOML.replace("12:00:00Z", "12:00:00+02:00"))
    assert config.model.rollout.start == datetime(2024, 3, 5, 10)


def test_rejects_missing_config_file(spark, folder):
    with pytest.raises(ConfigError, match="no configuration file"):
        WordCountConfig.load(spark, f"{folder}/absent.toml")


@pytest.mark.parametrize("text", ["", "# only a comment\n", "{}"])
def test_rejects_empty_config(text):
    with pytest.raises(ConfigError, match="is empty"):
        WordCountConfig.parse(text)


def test_error_lists_all_missing_settings():
    text = '{"app_name": "a", "topic": "t", "channel": "", "batch_seconds": null}'
    with pytest.raises(
        ConfigError, match="missing.*: batch_seconds, output_folder, channel"
    ):
        WordCountConfig.parse(text)


@pytest.mark.parametrize(
    "old, new, complaint",
    [
        ('group_id = "forecasters"', "", "missing settings: consumer.group_id"),
        ("retries = 5", "retry = 5", "unknown settings: producer.retry"),
        ("retries = 5", 'retries = "5"', "producer.retries must be of type int"),
        ("retries = 5", "retries = ", "cannot be read"),
        ("batch_seconds = 1", "batch_seconds = 0", "at least 1"),
        ("lag = 12", "lag = 0", "lag must be at least 1"),
        ('name = "live"', "", "missing settings: model.name"),
        ('name = "live"', 'predictor = "own:function"', "no use for model.weights"),
        ('reset = "earliest"', 'reset = "oldest"', "one of earliest, latest"),
        ("2024-03-05T12:00:00Z", '"noon"', "model.rollout.start must be a date"),
    ],
)
def test_invalid_setting_raises_descriptive_error(old, new, complaint):
    with pytest.raises(ConfigError, match=complaint):
        ForecastConfig.parse(FORECAST_TOML.replace(old, new))
