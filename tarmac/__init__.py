"""tarmac: batch and streaming warehouse loads and reports for two travel domains.

Air traffic: daily movement reports of Argentine airports (one row per take-off
or landing seen at an airport) and the list of airfields.  Vehicle rentals:
US car-sharing listings and the reference list of US states.

Raw extracts arrive as text.  The loads clean, type and filter them into warehouse
tables; the reports answer business questions over those tables.  Everything is
expressed with the DataFrame API so that Catalyst prunes columns, pushes filters
to the scan and plans partial aggregation before every shuffle.

Layout:

* ``functions``  column expressions: tolerant casts, date and time parsing, name folding
* ``operators``  reusable DataFrame steps: cleaning specs, joins, rankings,
  data-quality checks, sketches, graph iterations, seasonal profiles
* ``sources``    raw readers, header checks, landing, warehouse tables, CSV export
* ``plans``      the two domains: loads and reports as DataFrame -> DataFrame functions
* ``jobs``       entry points taking ``(spark, source_dir)`` that read raw extracts
* ``streaming``  Structured Streaming versions of the loads and running totals
"""

__all__ = ["functions", "operators", "sources", "plans", "jobs", "streaming"]
