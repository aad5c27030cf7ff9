"""Schemas of the raw tables and the source deliveries that feed them."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INTEGER = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()
BINARY = BinaryType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_EMISSIONS = _build_schema(
    imo_number=STRING,
    vessel_name=STRING,
    ship_type=STRING,
    reporting_period=INTEGER,
    technical_efficiency=STRING,
    port_of_registry=STRING,
    home_port=STRING,
    ice_class=STRING,
    doc_issue_date=STRING,
    doc_expiry_date=STRING,
    verifier_name=STRING,
    verifier_nab=STRING,
    verifier_address=STRING,
    verifier_city=STRING,
    verifier_country=STRING,
    verifier_accreditation_number=STRING,
    a_total_fuel_consumption_mt=DOUBLE,
    a_on_laden_voyages_mt=DOUBLE,
    total_co2_emissions_mt=DOUBLE,
    co2_emissions_on_laden_voyages_mt=DOUBLE,
    co2_emissions_between_ms_ports_mt=DOUBLE,
    co2_emissions_from_ms_ports_mt=DOUBLE,
    co2_emissions_to_ms_ports_mt=DOUBLE,
    co2_emissions_at_berth_mt=DOUBLE,
    co2_emissions_passenger_transport_mt=DOUBLE,
    co2_emissions_freight_transport_mt=DOUBLE,
    fuel_consumption_on_laden_mt=DOUBLE,
    fuel_consumption_between_ports_mt=DOUBLE,
    fuel_consumption_departed_from_ports_mt=DOUBLE,
    fuel_consumption_to_ports_mt=DOUBLE,
    fuel_consumption_at_berth_mt=DOUBLE,
    fuel_consumption_passenger_transport_mt=DOUBLE,
    fuel_consumption_freight_transport_mt=DOUBLE,
    distance_travelled_nm=DOUBLE,
    time_at_sea_hours=DOUBLE,
    average_speed_knots=DOUBLE,
    monitoring_method_a=BOOLEAN,
    monitoring_method_b=BOOLEAN,
    monitoring_method_c=BOOLEAN,
    monitoring_method_d=BOOLEAN,
    deadweight_tonnes=DOUBLE,
    gross_tonnage=DOUBLE,
    annual_average_eeoi=DOUBLE,
    annual_average_co2_kg_per_nm=DOUBLE,
    loaded_at=TIMESTAMP_NTZ,
)

RAW_POSITIONS = _build_schema(
    seq=LONG,
    mmsi=STRING,
    imo_number=STRING,
    vessel_name=STRING,
    ship_type=INTEGER,
    latitude=DOUBLE,
    longitude=DOUBLE,
    speed_knots=DOUBLE,
    course=DOUBLE,
    heading=DOUBLE,
    destination=STRING,
    navigation_status=INTEGER,
    message_type=STRING,
    received_at=TIMESTAMP_NTZ,
    loaded_at=TIMESTAMP_NTZ,
)

RAW_WEATHER = _build_schema(
    latitude=DOUBLE,
    longitude=DOUBLE,
    forecast_time=TIMESTAMP_NTZ,
    wave_height_m=DOUBLE,
    wave_direction_deg=DOUBLE,
    wave_period_s=DOUBLE,
    wind_speed_ms=DOUBLE,
    wind_direction_deg=DOUBLE,
    water_temperature_c=DOUBLE,
    current_speed_ms=DOUBLE,
    current_direction_deg=DOUBLE,
    loaded_at=TIMESTAMP_NTZ,
)

RAW_REGISTRY = _build_schema(
    imo_number=STRING,
    vessel_name=STRING,
    design_type=STRING,
    hull_type=STRING,
    has_x_bow=BOOLEAN,
    build_year=INTEGER,
    owner=STRING,
    ship_category=STRING,
)

RAW_TABLES = {
    "raw_emissions": RAW_EMISSIONS,
    "raw_positions": RAW_POSITIONS,
    "raw_weather": RAW_WEATHER,
    "raw_registry": RAW_REGISTRY,
}

DELIVERY_TABLES = {
    "emission_files": _build_schema(
        file_id=LONG, folder=STRING, file_name=STRING, content=BINARY
    ),
    "ais_messages": _build_schema(seq=LONG, received_at=STRING, payload=STRING),
    "forecast_responses": _build_schema(
        response_id=LONG,
        latitude=DOUBLE,
        longitude=DOUBLE,
        fetched_at=TIMESTAMP_NTZ,
        payload=STRING,
    ),
    "registry_files": _build_schema(file_id=LONG, file_name=STRING, content=BINARY),
}

INPUT_TABLES = RAW_TABLES | DELIVERY_TABLES
