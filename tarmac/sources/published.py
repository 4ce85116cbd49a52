"""Landing the extracts as published: delimited text with their original headers.

The movement reports, the airfield list and the state list are ``;``-separated;
the vehicle listings are ``,``-separated with dotted headers.  Landing reads
each file on its own, renames the published headers to the raw column names the
loads read (other columns pass through untouched), and writes one Parquet text
dataset per source under the landing folder.  That folder is then a valid
``source_dir`` for every job in :mod:`tarmac.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.cleaning import rename_columns
from tarmac.sources.landing import land_raw
from tarmac.sources.raw import read_delimited, require_headers

# Published headers of the movement reports and the raw names the flight load reads.
MOVEMENT_HEADERS = {
    "Fecha": "fecha",
    "Hora UTC": "hora_utc",
    "Clase de Vuelo (todos los vuelos)": "clase_de_vuelo",
    "Clasificación Vuelo": "clasificacion_vuelo",
    "Tipo de Movimiento": "tipo_de_movimiento",
    "Aeropuerto": "aeropuerto",
    "Origen / Destino": "origen_destino",
    "Aerolinea Nombre": "aerolinea_nombre",
    "Aeronave": "aeronave",
    "Pasajeros": "pasajeros",
    "Calidad dato": "calidad_dato",
}

# Published headers of the vehicle listings and the raw names the rental load reads.
LISTING_HEADERS = {
    "fuelType": "fuel_type",
    "rating": "rating",
    "renterTripsTaken": "renter_trips_taken",
    "reviewCount": "review_count",
    "location.city": "location_city",
    "location.country": "location_country",
    "location.latitude": "location_latitude",
    "location.longitude": "location_longitude",
    "location.state": "location_state",
    "owner.id": "owner_id",
    "rate.daily": "rate_daily",
    "vehicle.make": "vehicle_make",
    "vehicle.model": "vehicle_model",
    "vehicle.type": "vehicle_type",
    "vehicle.year": "vehicle_year",
}

# Published headers of the US state list and the raw names the rental load reads.
STATE_HEADERS = {
    "Geo Point": "geo_point",
    "Geo Shape": "geo_shape",
    "Year": "ref_year",
    "Official Code State": "official_code_state",
    "Official Name State": "official_name_state",
    "Iso 3166-3 Area Code": "iso_3166_3_area_code",
    "Type": "area_type",
    "United States Postal Service state abbreviation": "usps_state_code",
    "State FIPS Code": "state_fips_code",
    "State GNIS Code": "state_gnis_code",
}

# Source name -> (separator, header renames).  The airfield list already uses the raw names.
PUBLISHED_FORMATS = {
    "movements_2021": (";", MOVEMENT_HEADERS),
    "movements_2022": (";", MOVEMENT_HEADERS),
    "airport_details": (";", {}),
    "car_listings": (",", LISTING_HEADERS),
    "state_georef": (";", STATE_HEADERS),
}


def read_published(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Read one published extract as text columns under the raw names the loads read.

    A missing header is an error that names it as published.
    """
    sep, renames = PUBLISHED_FORMATS[source]
    return rename_columns(require_headers(read_delimited(spark, path, sep), list(renames), source), renames)


def land_published(spark: SparkSession, files: dict[str, str], landing_dir: str) -> DataFrame:
    """Land published extracts (``{source: path}``) and report the rows landed per source."""
    return land_raw(spark, {source: read_published(spark, source, path) for source, path in files.items()}, landing_dir)
