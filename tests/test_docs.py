"""Check that the documentation is in sync with the code."""

import re
from pathlib import Path

import pytest

from cabstand.cli import main
from cabstand.jobs import all_jobs

ROOT = Path(__file__).parent.parent


def test_job_documentation_matches_docstrings():
    documented = set(
        re.findall(
            r"^\| `(\w+)` \| (.+) \|$",
            (ROOT / "docs/jobs.md").read_text("utf-8"),
            re.MULTILINE,
        )
    )
    assert {(name, job.__doc__) for name, job in all_jobs().items()} <= documented


def test_readme_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    commands = re.findall(r"^ {4}([a-z-]+)\s", capsys.readouterr().out, re.MULTILINE)
    readme = (ROOT / "README.md").read_text("utf-8")
    assert (
        "run" in commands
        and [name for name in commands if f"`{name}`" not in readme] == []
    )
