"""twinledger: reconcile two feeds that should record the same transactions.

The library is a set of DataFrame-to-DataFrame functions on Spark:

* ``sources``   declared feed schemas, scans, table sinks and report export;
* ``functions`` column expressions: calendar slices, prefix stripping,
                rule tables compiled into ``CASE WHEN`` expressions;
* ``operators`` generic reconciliation operators: per-row side counts,
                set and multiset differences, group comparison, matching;
* ``plans``     the mobile top-up preset and every report and job built on it;
* ``streaming`` Structured Streaming versions of the conforming, totals,
                detail and validation jobs.
"""

__version__ = "0.1.0"
