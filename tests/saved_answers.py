"""A transport for tests that answers from files instead of the network."""

import json
from pathlib import Path

_given: dict[tuple[str, int], int] = {}


def replay(url, params):
    """The next answer of ``<folder>/<offset>.json``, whose last one repeats; 404 without a file. ``url`` is the folder."""
    folder, offset = url.removeprefix("file://"), int(params["$offset"])
    path = Path(folder) / f"{offset}.json"
    if not path.exists():
        return 404, None
    answers = json.loads(path.read_text())
    number = _given.get((folder, offset), 0)
    _given[folder, offset] = number + 1
    answer = answers[min(number, len(answers) - 1)]
    return int(answer["status"]), answer.get("body")
