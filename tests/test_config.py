"""Tests for config loading, validation and split dates."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from shelfcast.config import Config, SplitDates, load_config


def load(tmp_path, text):
    (tmp_path / "config.toml").write_text(text)
    return load_config(str(tmp_path / "config.toml"))


def test_example_config_matches_defaults():
    assert (
        load_config(str(Path(__file__).parents[1] / "examples" / "config.toml"))
        == Config()
    )


def test_omitted_settings_use_defaults(tmp_path):
    config = load(tmp_path, "[training.booster]\ntrees = 5")
    assert config.training.booster == replace(Config().training.booster, trees=5)
    assert config.forecast == Config().forecast


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("[training.booster]\ntress = 5", "Unknown settings.*tress"),
        ("[training.split]\ntrain_end = 2023-10-01", "must follow"),
        ("[forecast]\nlast_day = 2023-01-01", "before its first day"),
        ('[forecast]\nlast_day = "2025-01-01"', "last_day must be of type date"),
        ("training = 3", "training must be a table"),
    ],
)
def test_rejects_invalid_settings(tmp_path, text, message):
    with pytest.raises(ValueError, match=message):
        load(tmp_path, text)


def test_validation_split_uses_last_quarter_of_training_period():
    assert SplitDates().for_validation() == SplitDates(
        date(2023, 6, 30), date(2023, 7, 1), date(2023, 9, 30)
    )


@pytest.mark.parametrize(
    ("first", "last", "months"),
    [
        ("2023-10-01", "2023-12-31", [10, 11, 12]),
        ("2023-10-02", "2023-12-30", [11]),
        ("2023-10-05", "2023-11-20", []),
    ],
)
def test_backtest_uses_only_full_months_of_test_period(first, last, months):
    split = SplitDates(
        test_start=date.fromisoformat(first), test_end=date.fromisoformat(last)
    )
    assert split.whole_test_months() == tuple(date(2023, month, 1) for month in months)
