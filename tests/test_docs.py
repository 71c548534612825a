"""Check that the README documents every CLI command."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from tickerloom.cli import main

REPO_ROOT = Path(__file__).parents[1]


def test_readme_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    commands = re.findall(r"^    ([a-z-]+)", capsys.readouterr().out, re.M)
    readme = (REPO_ROOT / "README.md").read_text("utf-8")
    assert commands and all(f"`{command}`" in readme for command in commands)
