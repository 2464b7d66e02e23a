"""Parsers for the API responses saved by collectors (``schemas.COLLECTOR_RUNS``). This package makes no API calls.

Each provider module has a ``parse_entries`` function that returns at least one row per run, with these columns:

- the ``RUN_COLUMNS``;
- ``failure``: if set on any row of a run, the whole run has failed;
- ``cover_start`` and ``cover_end``: the date range the run covers (end exclusive);
- ``spend_date``, ``service``, ``amount`` and ``currency``: a spend record, unless ``spend_date`` is null.
"""
