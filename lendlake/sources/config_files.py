"""Load rule and detector definitions from config files."""

import json
import tomllib
from pathlib import Path


def read_config(path: str | Path) -> dict:
    """Parse a TOML, JSON or YAML config file. YAML requires PyYAML."""
    path = Path(path)
    text = path.read_text(encoding="utf-8")
    if path.suffix == ".toml":
        return tomllib.loads(text)
    if path.suffix == ".json":
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            f"reading {path.name} needs PyYAML; TOML and JSON do not"
        ) from error
    return yaml.safe_load(text) or {}
