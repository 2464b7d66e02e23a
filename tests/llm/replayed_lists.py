"""Reference implementation that classifies captures by replaying URL list changes in chronological order."""

from collections import defaultdict
from itertools import product
from urllib.parse import urlsplit

ACTION_PRECEDENCE = {"remove": 0, "allow": 1, "block": 2}


def _split_url(url):
    parts = urlsplit(url if "//" in url else f"//{url}")
    return tuple(parts.hostname.split(".")), tuple(
        segment for segment in parts.path.split("/") if segment
    )


def replay_list_changes(captures, changes):
    """Yield each capture with its verdict, the deciding list entry and the number of active matching entries.

    The last two values of each capture must be its URL and timestamp.
    """
    histories = defaultdict(lambda: defaultdict(dict))
    for list_name, target, action, changed_at in sorted(
        changes, key=lambda change: (change[3], ACTION_PRECEDENCE[change[2]])
    ):
        histories[_split_url(target)][list_name][changed_at] = action
    for capture in captures:
        (labels, segments), active_entries = _split_url(capture[-2]), []
        for host_start, path_end in product(
            range(len(labels)), range(len(segments) + 1)
        ):
            host = labels[host_start:]
            path = segments[:path_end]
            for list_name, history in histories.get((host, path), {}).items():
                state, valid_from = "remove", None
                for changed_at, action in history.items():
                    if changed_at <= capture[-1] and action != state:
                        state, valid_from = action, changed_at
                if state != "remove":
                    target = "/".join([".".join(host), *path])
                    active_entries.append(
                        (
                            (len(host), len(path), ACTION_PRECEDENCE[state], list_name),
                            (state, list_name, target, valid_from),
                        )
                    )
        yield *capture, *max(
            active_entries, default=((), ("unlisted", None, None, None))
        )[1], len(active_entries)
