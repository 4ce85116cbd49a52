"""Entry points taking ``(spark, source_dir)``.

``source_dir`` holds the raw extracts as landed text tables, one Parquet
dataset per source (``movements_2021``, ``movements_2022``, ``airport_details``,
``car_listings``, ``state_georef``).  Each job reads what it needs, runs a plan
from :mod:`tarmac.plans` and returns the result as a DataFrame; loads also
write their warehouse table and return the stored rows.
"""
