"""Declared layouts of the raw trip files, one description per service.

Column order follows each service's monthly file, because CSV loads map fields
by position. Names are lower case; Spark resolves them case-insensitively, so
headers such as ``PULocationID`` read into ``pulocationid``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


GREEN_DDL = (
    "vendorid int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, ratecodeid int, pulocationid int, dolocationid int, passenger_count int, "
    "trip_distance double, fare_amount double, extra double, mta_tax double, tip_amount double, "
    "tolls_amount double, ehail_fee double, improvement_surcharge double, total_amount double, "
    "payment_type int, trip_type string, congestion_surcharge double"
)

YELLOW_DDL = (
    "vendorid int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count int, trip_distance double, ratecodeid int, store_and_fwd_flag string, "
    "pulocationid int, dolocationid int, payment_type int, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double"
)

FHV_DDL = (
    "dispatching_base_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "pulocationid string, dolocationid string, sr_flag string, affiliated_base_number string"
)

HVFHV_DDL = (
    "hvfhs_license_num string, dispatching_base_num string, pickup_datetime timestamp_ntz, "
    "dropoff_datetime timestamp_ntz, pulocationid int, dolocationid int, sr_flag string"
)

ZONES_DDL = "locationid int, borough string, zone string, service_zone string"


# What the columns of the trip files mean, for descriptions of stored tables.
COLUMN_COMMENTS = {
    "vendorid": "code of the company whose meter recorded the trip",
    "lpep_pickup_datetime": "time the meter was started",
    "lpep_dropoff_datetime": "time the meter was stopped",
    "tpep_pickup_datetime": "time the meter was started",
    "tpep_dropoff_datetime": "time the meter was stopped",
    "pickup_datetime": "time the trip began",
    "dropoff_datetime": "time the trip ended",
    "passenger_count": "passengers, as the driver entered them",
    "trip_distance": "miles driven by the meter",
    "ratecodeid": "code of the rate in force at the end of the trip",
    "store_and_fwd_flag": "Y if the trip was stored in the vehicle before it was sent",
    "pulocationid": "zone where the trip began",
    "dolocationid": "zone where the trip ended",
    "payment_type": "code of how the passenger paid",
    "fare_amount": "dollars by time and distance",
    "extra": "dollars of rush-hour and night surcharges",
    "mta_tax": "dollars of transport tax",
    "tip_amount": "dollars of card tips; cash tips are not recorded",
    "tolls_amount": "dollars of tolls paid",
    "ehail_fee": "dollars for hailing by app",
    "improvement_surcharge": "dollars of improvement surcharge",
    "total_amount": "dollars charged in all, without cash tips",
    "congestion_surcharge": "dollars of congestion surcharge",
    "trip_type": "1 for a street hail, 2 for a dispatched trip",
    "dispatching_base_num": "licence of the base that dispatched the trip",
    "affiliated_base_number": "licence of the base the vehicle belongs to",
    "sr_flag": "1 for a shared ride",
}


def ddl_schema(ddl: str) -> T.StructType:
    """Parse a ``name type, ...`` list into a StructType."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()](), True))
    return T.StructType(fields)


_TYPES = {
    "int": T.IntegerType,
    "bigint": T.LongType,
    "double": T.DoubleType,
    "string": T.StringType,
    "timestamp_ntz": T.TimestampNTZType,
    "date": T.DateType,
    "boolean": T.BooleanType,
}


@dataclass(frozen=True)
class Service:
    """What differs between the trip services: layout, time columns, keys."""

    name: str            # as in file names: green, yellow, fhv, fhvhv
    table: str           # name of the raw table
    ddl: str             # declared file layout
    pickup: str          # pickup time column
    dropoff: str         # dropoff time column
    vendor: str          # column identifying who reported the trip
    key_columns: tuple   # fields of the five-field trip key, in key order

    @property
    def schema(self) -> T.StructType:
        return ddl_schema(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def file_name(self, year: int, month: int, suffix: str = ".csv.gz") -> str:
        return f"{self.name}_tripdata_{year:04d}-{month:02d}{suffix}"


GREEN = Service("green", "green_trips", GREEN_DDL, "lpep_pickup_datetime", "lpep_dropoff_datetime",
                "vendorid", ("vendorid", "lpep_pickup_datetime", "lpep_dropoff_datetime",
                             "pulocationid", "dolocationid"))
YELLOW = Service("yellow", "yellow_trips", YELLOW_DDL, "tpep_pickup_datetime", "tpep_dropoff_datetime",
                 "vendorid", ("vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                              "pulocationid", "dolocationid"))
FHV = Service("fhv", "fhv_trips", FHV_DDL, "pickup_datetime", "dropoff_datetime",
              "dispatching_base_num", ("dispatching_base_num", "pickup_datetime", "dropoff_datetime",
                                       "pulocationid", "dolocationid"))
HVFHV = Service("fhvhv", "hvfhv_trips", HVFHV_DDL, "pickup_datetime", "dropoff_datetime",
                "dispatching_base_num", ("dispatching_base_num", "pickup_datetime", "dropoff_datetime",
                                         "pulocationid", "dolocationid"))

SERVICES = {s.name: s for s in (GREEN, YELLOW, FHV, HVFHV)}


def service(name: str) -> Service:
    """Look up a service by its file-name prefix (``green``, ``yellow``, ``fhv``, ``fhvhv``)."""
    try:
        return SERVICES[name]
    except KeyError:
        raise ValueError(f"unknown service {name!r}; expected one of {sorted(SERVICES)}") from None
