"""arcmirror: manifest-driven mirroring of bulk files published behind HTML
directory indexes, expressed as Spark DataFrame jobs.

Index pages, links, planned tasks, transfer outcomes and log records are all
DataFrames.  Discovery, planning, reconciliation and log analysis are plain
Catalyst plans; only the three I/O stages (page fetches, file transfers and
storage listings) run Python on executors.
"""

__version__ = "0.1.0"
