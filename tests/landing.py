"""Write small landing directories of text files for stream tests."""

from __future__ import annotations

import os

# 2026-03-01 00:00:00 UTC: file modification times count up from here in seconds
BASE_S = 1_772_323_200


def write_files(directory: str, files: list[list[str]], start: int = 0, prefix: str = "f") -> list[str]:
    """Write one file per list of lines, each newer than the one before."""
    os.makedirs(directory, exist_ok=True)
    names = []
    for i, lines in enumerate(files, start=start):
        name = f"{prefix}{i:04d}.csv"
        path = os.path.join(directory, name)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n")
        os.utime(path, (BASE_S + i, BASE_S + i))
        names.append(name)
    return names
