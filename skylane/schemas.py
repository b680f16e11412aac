"""Input schemas and output column orders shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a delivered monthly on-time (flight leg) file, in file order.
FLIGHT_FILE_SCHEMA = T.StructType(
    [
        T.StructField("leg_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("fl_date", T.DateType()),
        T.StructField("op_unique_carrier", T.StringType()),
        T.StructField("tail_num", T.StringType()),
        T.StructField("op_carrier_fl_num", T.IntegerType()),
        T.StructField("origin_airport_id", T.LongType()),
        T.StructField("origin", T.StringType()),
        T.StructField("origin_city_name", T.StringType()),
        T.StructField("origin_state_abr", T.StringType()),
        T.StructField("origin_state_fips", T.IntegerType()),
        T.StructField("origin_state_nm", T.StringType()),
        T.StructField("dest_airport_id", T.LongType()),
        T.StructField("dest", T.StringType()),
        T.StructField("dest_city_name", T.StringType()),
        T.StructField("dest_state_abr", T.StringType()),
        T.StructField("dest_state_fips", T.IntegerType()),
        T.StructField("dest_state_nm", T.StringType()),
        T.StructField("crs_dep_time", T.IntegerType()),
        T.StructField("dep_time", T.IntegerType()),
        T.StructField("dep_delay", T.DoubleType()),
        T.StructField("dep_delay_new", T.DoubleType()),
        T.StructField("crs_arr_time", T.IntegerType()),
        T.StructField("arr_time", T.IntegerType()),
        T.StructField("arr_delay", T.DoubleType()),
        T.StructField("arr_delay_new", T.DoubleType()),
        T.StructField("cancelled", T.DoubleType()),
        T.StructField("cancellation_code", T.StringType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("carrier_delay", T.DoubleType()),
        T.StructField("weather_delay", T.DoubleType()),
        T.StructField("nas_delay", T.DoubleType()),
        T.StructField("security_delay", T.DoubleType()),
        T.StructField("late_aircraft_delay", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Columns of a delivered monthly segment traffic file, in file order.
SEGMENT_FILE_SCHEMA = T.StructType(
    [
        T.StructField("segment_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("unique_carrier", T.StringType()),
        T.StructField("airline_id", T.LongType()),
        T.StructField("unique_carrier_name", T.StringType()),
        T.StructField("origin_airport_id", T.LongType()),
        T.StructField("origin", T.StringType()),
        T.StructField("origin_city_name", T.StringType()),
        T.StructField("origin_state_abr", T.StringType()),
        T.StructField("origin_state_nm", T.StringType()),
        T.StructField("origin_country_name", T.StringType()),
        T.StructField("dest_airport_id", T.LongType()),
        T.StructField("dest", T.StringType()),
        T.StructField("dest_city_name", T.StringType()),
        T.StructField("dest_state_abr", T.StringType()),
        T.StructField("dest_state_nm", T.StringType()),
        T.StructField("dest_country_name", T.StringType()),
        T.StructField("aircraft_type", T.IntegerType()),
        T.StructField("class", T.StringType()),
        T.StructField("data_source", T.StringType()),
        T.StructField("departures_scheduled", T.DoubleType()),
        T.StructField("departures_performed", T.DoubleType()),
        T.StructField("seats", T.DoubleType()),
        T.StructField("passengers", T.DoubleType()),
        T.StructField("freight", T.DoubleType()),
        T.StructField("mail", T.DoubleType()),
        T.StructField("payload", T.DoubleType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Carrier code list: code and full description.
CARRIER_LIST_SCHEMA = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("description", T.StringType())]
)

# State coordinates, decimal degrees kept as text.
STATE_POINTS_SCHEMA = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("state_name", T.StringType()),
    ]
)

# The daily state feed's 41 fields in delivered order; bound by position, header names ignored.
# Dotted names are flat column names, not struct paths; the unusedN fields are placeholders for
# columns the feed carries but the jobs never read.
FEED_FIELDS = [
    ("date", T.StringType()),
    ("country", T.StringType()),
    ("state", T.StringType()),
    ("county", T.StringType()),
    ("fips", T.IntegerType()),
    ("lat", T.StringType()),
    ("long", T.StringType()),
    ("locationId", T.StringType()),
    ("actuals.cases", T.IntegerType()),
    ("actuals.deaths", T.IntegerType()),
    ("actuals.positiveTests", T.IntegerType()),
    ("actuals.negativeTests", T.IntegerType()),
    ("actuals.contactTracers", T.IntegerType()),
    ("actuals.hospitalBeds.capacity", T.IntegerType()),
    ("actuals.hospitalBeds.currentUsageTotal", T.IntegerType()),
    ("actuals.hospitalBeds.currentUsageCovid", T.IntegerType()),
    ("unused1", T.StringType()),
    ("actuals.icuBeds.capacity", T.IntegerType()),
    ("actuals.icuBeds.currentUsageTotal", T.IntegerType()),
    ("actuals.icuBeds.currentUsageCovid", T.IntegerType()),
    ("unused2", T.StringType()),
    ("actuals.newCases", T.IntegerType()),
    ("actuals.vaccinesDistributed", T.IntegerType()),
    ("actuals.vaccinationsInitiated", T.IntegerType()),
    ("actuals.vaccinationsCompleted", T.IntegerType()),
    ("metrics.testPositivityRatio", T.IntegerType()),
    ("metrics.testPositivityRatioDetails", T.StringType()),
    ("metrics.caseDensity", T.DoubleType()),
    ("metrics.contactTracerCapacityRatio", T.DoubleType()),
    ("metrics.infectionRate", T.DoubleType()),
    ("metrics.infectionRateCI90", T.DoubleType()),
    ("unused3", T.StringType()),
    ("unused4", T.StringType()),
    ("metrics.icuCapacityRatio", T.DoubleType()),
    ("riskLevels.overall", T.IntegerType()),
    ("metrics.vaccinationsInitiatedRatio", T.DoubleType()),
    ("metrics.vaccinationsCompletedRatio", T.DoubleType()),
    ("actuals.newDeaths", T.IntegerType()),
    ("actuals.vaccinesAdministered", T.IntegerType()),
    ("riskLevels.caseDensity", T.IntegerType()),
    ("cdcTransmissionLevel", T.IntegerType()),
]
FEED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEED_FIELDS])

DELAY_CAUSES = ["CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY"]

DELAY_MONTHLY_COLUMNS = [
    "OP_UNIQUE_CARRIER", "UNIQUE_CARRIER_NAME", "MONTH", "YEAR", *DELAY_CAUSES,
    "ARR_DELAY", "DEP_DELAY", "DEST_STATE_NM", "ORIGIN_STATE_NM",
]

TRAFFIC_MONTHLY_COLUMNS = [
    "Passengers", "Seats", "Occupancy_Ratio", "Freight", "Mail", "Distance", "UNIQUE_CARRIER",
    "UNIQUE_CARRIER_NAME", "ORIGIN_STATE_ABR", "ORIGIN_STATE_NM", "DEST_STATE_ABR", "DEST_STATE_NM",
    "YEAR", "MONTH", "DATA_SOURCE", "CARRIER_ORIGIN",
]
TRAFFIC_GROUP_COLUMNS = [
    "UNIQUE_CARRIER", "UNIQUE_CARRIER_NAME", "ORIGIN_STATE_ABR", "ORIGIN_STATE_NM",
    "DEST_STATE_ABR", "DEST_STATE_NM", "YEAR", "MONTH", "DATA_SOURCE",
]

EPIDEMIC_MEASURES = ["Cases", "Deaths", "NewCases", "NewDeaths", "VaccAdmin"]

ROUTE_MONTHLY_COLUMNS = [
    "OP_UNIQUE_CARRIER", *DELAY_CAUSES, "ARR_DELAY", "DEP_DELAY", "DEST_STATE_NM",
    "ORIGIN_STATE_NM", "YEAR", "MONTH", "UNIQUE_CARRIER_NAME", "Passengers", "Seats",
    "Occupancy_Ratio", "Freight", "Mail", "Distance", "DATA_SOURCE", "CARRIER_ORIGIN",
    "DEST_STATE_ABR", "ORIGIN_STATE_ABR",
]

EPIDEMIC_ENRICHMENT = [
    ("CovidYear", "int"), ("CovidMonth", "int"), ("state", "string"),
    *[(f"OriginState{m}", "bigint") for m in EPIDEMIC_MEASURES],
    *[(f"DestState{m}", "bigint") for m in EPIDEMIC_MEASURES],
]

ROUTE_IMPACT_COLUMNS = ROUTE_MONTHLY_COLUMNS + [n for n, _ in EPIDEMIC_ENRICHMENT]

ROUTE_IMPACT_DDL = ", ".join(
    [
        "OP_UNIQUE_CARRIER string", *[f"{c} double" for c in DELAY_CAUSES], "ARR_DELAY double",
        "DEP_DELAY double", "DEST_STATE_NM string", "ORIGIN_STATE_NM string", "YEAR int",
        "MONTH int", "UNIQUE_CARRIER_NAME string", "Passengers double", "Seats double",
        "Occupancy_Ratio double", "Freight double", "Mail double", "Distance double",
        "DATA_SOURCE string", "CARRIER_ORIGIN string", "DEST_STATE_ABR string",
        "ORIGIN_STATE_ABR string", *[f"{n} {t}" for n, t in EPIDEMIC_ENRICHMENT],
    ]
)

_DDL_TYPES = {"string": T.StringType(), "double": T.DoubleType(), "int": T.IntegerType(), "bigint": T.LongType()}
ROUTE_IMPACT_SCHEMA = T.StructType(
    [T.StructField(n, _DDL_TYPES[t]) for n, t in (part.split(" ") for part in ROUTE_IMPACT_DDL.split(", "))]
)
