"""Configuration for the scheduled commands, read from a TOML file."""

from __future__ import annotations

import logging
import tomllib
from dataclasses import dataclass, fields
from pathlib import Path
from urllib.parse import urlparse


class ConfigError(Exception):
    """Raised when the configuration is invalid, before any work is attempted."""


@dataclass(frozen=True)
class Config:
    """Input and output locations and other settings for the commands.

    Attributes:
        store: Root directory of the store.
        tables: Data directory that provides the series registry, the seed rows for a new store,
            and the captures unless ``landing`` is set.
        landing: Landing directory for downloaded files.
        buckets: Number of buckets per month in a new store; see `Store`.
    """

    store: str
    tables: str | None = None
    landing: str | None = None
    log_level: str = "INFO"
    buckets: int | None = None

    def __post_init__(self) -> None:
        if not self.store:
            raise ConfigError("'store' must name a folder")
        if not (self.tables or self.landing):
            raise ConfigError("'tables' or 'landing' must name a folder to read from")
        if self.log_level not in logging.getLevelNamesMapping():
            raise ConfigError(f"{self.log_level!r} is not a log level")
        if self.buckets is not None and self.buckets < 1:
            raise ConfigError("'buckets' must be at least 1")


def read_config(path: Path) -> Config:
    """Read the config file. Relative paths resolve against its directory, not the working directory."""
    try:
        settings = tomllib.loads(path.read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise ConfigError(f"cannot read {path}: {error}") from error

    valid_keys = {field.name for field in fields(Config)}
    for name, value in settings.items():
        if name not in valid_keys:
            raise ConfigError(
                f"{path}: {name!r} is not one of the settings {sorted(valid_keys)}"
            )
        expected_type = int if name == "buckets" else str
        if type(value) is not expected_type:
            raise ConfigError(
                f"{path}: {name!r} must be of type {expected_type.__name__}"
            )
        if name == "log_level":
            settings[name] = value.upper()
        elif expected_type is str and value and not urlparse(value).scheme:
            settings[name] = str(path.resolve().parent / value)
    return Config(**{"store": "", **settings})
