"""playledger: weekly play-based payout statements for rights holders, on Spark.

The library turns raw daily play events into a weekly report: it selects each
week's qualifying plays, credits every play to whoever held the track's rights
at the moment of play, attaches one display title per track and spreads each
holder's weekly payout evenly over their plays as a unit price.

Layout:

* ``functions``  - Column expressions for the reporting calendar and UTC dates.
* ``sources``    - declared-schema readers, shard scans, payout loading and the
                   week-replacing writer for stored outputs.
* ``operators``  - DataFrame -> DataFrame building blocks (filters, ownership
                   joins, titles, pricing, data-quality checks, audits, charts).
* ``plans``      - the five report stages and the jobs built from them (daily
                   run, backfill, restart, refresh detection, statements).
* ``streaming``  - Structured Streaming ingest, running counts and refresh.
"""

__version__ = "0.1.0"
