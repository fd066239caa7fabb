"""Raw table schemas and helpers for reading the tables from Parquet without schema inference.

Jobs rely only on the key constraints documented here. Any other value may be null, NaN, malformed or duplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RAW_SCHEMAS = {
    # Daily sales per store, with the number of SKUs repriced up and down and the mean fractional price changes.
    "store_days": """
        section_id bigint, store string, sale_date date, units bigint, revenue double,
        skus_up bigint, skus_down bigint, price_rise double, price_fall double""",
    # Store checkout sections. section_id is never null, and rows that share it are duplicates.
    "stores": """
        section_id bigint, store_id bigint, city_id bigint, region_id bigint, store string, section_name string,
        city string, region_name string, opens_at timestamp_ntz, closes_at timestamp_ntz, productivity double,
        staff int, skus bigint, tills int, self_checkouts int""",
    # Holidays as entered by each store, including whether it opened and whether the date is the same every year.
    "store_holidays": """
        store_id bigint, store string, holiday_date date, description string, status string, is_fixed string""",
    # Stock counts, campaigns and building works. start_date and end_date are inclusive.
    "store_events": """
        store_id bigint, store string, description string, start_date date, end_date date""",
    # One row per patient_id.
    "patients": """
        patient_id string, birth_date date, death_date date, first_name string, last_name string,
        gender string, race string, ethnicity string""",
    # Condition episodes. stop_date is null for ongoing episodes.
    "patient_conditions": """
        patient_id string, start_date date, stop_date date, condition_code bigint, description string""",
    # Measurements and notes. description identifies the kind of observation, and values are stored as strings.
    "patient_observations": """
        patient_id string, obs_date date, encounter_id string, obs_code string, description string,
        obs_value string, obs_units string, obs_type string""",
    # Car repairs. Amounts, hours and dates are strings. job_id is never null, and rows that share it are duplicates.
    "repair_jobs": """
        job_id bigint, creation_date string, brand string, car_model string, kms string, appraisal_date string,
        workshop string, status string, authorization_date string, parts_estimate string,
        body_labour_estimate string, paint_labour_estimate string, paint_material_estimate string,
        extra_material_estimate string, immobilized string, towing_serial int, situation string,
        scheduled_date string, repair_time string, start_date string, end_date string, delay_days string,
        body_hours string, paint_hours string, paint_hours_estimate string, body_hours_estimate string""",
    # Bike trips. trip_id and start_time are never null, and rows that share a trip_id are duplicates.
    "bike_trips": """
        trip_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, bike_id bigint, trip_duration string,
        from_station_id bigint, from_station_name string, to_station_id bigint, to_station_name string,
        user_type string, gender string, birth_year double""",
    # One row per customer_id; churn indicates whether the subscriber left.
    "telecom_customers": """
        customer_id string, gender string, senior_citizen int, partner string, dependents string, tenure int,
        phone_service string, multiple_lines string, internet_service string, online_security string,
        online_backup string, device_protection string, tech_support string, streaming_tv string,
        streaming_movies string, contract string, paperless_billing string, payment_method string,
        monthly_charges double, total_charges string, churn string, phone string, member_no string""",
    # One row per customer_id; exited indicates whether the customer churned. Also the shop's customer dimension.
    "bank_customers": """
        customer_id bigint, row_no bigint, surname string, credit_score int, country string, gender string, age int,
        tenure int, balance double, num_products int, has_card int, is_active int, salary double, exited int,
        complain int, satisfaction int, card_type string, points int""",
    # Purchases and returns. A return has a negative qty and reuses the purchase's transaction_id, which is never null.
    "shop_transactions": """
        transaction_id bigint, customer_id bigint, tran_date date, category string, subcategory string,
        qty int, amount double, store_type string""",
}


def raw_schema(name: str) -> StructType:
    """Return the schema of a raw table."""
    return StructType.fromDDL(RAW_SCHEMAS[name])


def raw_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table in ``data_dir``: ``NAME.parquet``, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table from ``data_dir`` using its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(data_dir, name))
