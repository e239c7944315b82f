"""Explicit schemas for every dataset the library reads. Readers never use schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
DOUBLES = ArrayType(DOUBLE)
INT = IntegerType()
LONG = LongType()
STRING = StringType()
UTC_TIME = TimestampNTZType()


def record(**fields: DataType) -> StructType:
    """Build a StructType with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def array_of(**fields: DataType) -> ArrayType:
    """Build an ArrayType of structs with the given nullable fields."""
    return ArrayType(record(**fields))


FACILITY_COUNTS = record(
    facility_id=LONG,
    report_date=DATE,
    reference_date=DATE,
    geo_value=STRING,
    disease=STRING,
    metric=STRING,
    value=LONG,
)

LATEST_COUNTS = record(
    facility_id=LONG,
    disease=STRING,
    metric=STRING,
    reference_date=DATE,
    geo_value=STRING,
    value=LONG,
    first_report=DATE,
    last_report=DATE,
)

JURISDICTIONS = record(geo_value=STRING, geo_type=STRING, geo_name=STRING)

JOB_REQUESTS = record(
    request_id=LONG,
    job_id=STRING,
    kind=STRING,
    state=STRING,
    disease=STRING,
    task_exclusions=STRING,
    report_date=STRING,
    production_date=STRING,
    facility_active_proportion=DOUBLE,
    output_container=STRING,
    requested_at=UTC_TIME,
)

FILE = record(path=STRING, blob_storage_container=STRING)

SAMPLER_OPTIONS = record(
    cores=INT,
    chains=INT,
    iter_warmup=INT,
    iter_sampling=INT,
    max_treedepth=INT,
    adapt_delta=DOUBLE,
)

TASK_CONFIGS = record(
    task_id=STRING,
    job_id=STRING,
    disease=STRING,
    geo_value=STRING,
    geo_type=STRING,
    report_date=DATE,
    production_date=DATE,
    min_reference_date=DATE,
    max_reference_date=DATE,
    random_state=INT,
    horizon=INT,
    model=STRING,
    config_version=STRING,
    quantile_width=DOUBLES,
    low_case_count_thresholds=MapType(STRING, INT),
    data=FILE,
    exclusions=FILE,
    parameters=record(
        as_of_date=STRING,
        generation_interval=FILE,
        delay_interval=FILE,
        right_truncation=FILE,
    ),
    priors=record(rt=record(mean=DOUBLE, sd=DOUBLE), gp=record(alpha_sd=DOUBLE)),
    sampler_opts=SAMPLER_OPTIONS,
    output_container=STRING,
)

TASK_DATES = [
    "report_date",
    "production_date",
    "min_reference_date",
    "max_reference_date",
]

# The JSON config schema matches TASK_CONFIGS, except that dates are strings, random_state is named
# seed, and data may list the dates the file covers.
_COVERED_DATES = record(report_date=ArrayType(STRING), reference_date=ArrayType(STRING))
_CONFIG_TYPES = dict.fromkeys(TASK_DATES, STRING) | {
    "data": StructType([*FILE, *_COVERED_DATES])
}
CONFIG = record(
    **{
        field.name.replace("random_state", "seed"): _CONFIG_TYPES.get(
            field.name, field.dataType
        )
        for field in TASK_CONFIGS
    }
)

STORED_FILES = SITE_FILES = record(path=STRING, modified_at=UTC_TIME, content=STRING)

INPUT_FILES = record(path=STRING, container=STRING, content=BinaryType())

POINT_EXCLUSIONS = record(
    path=STRING,
    reference_date=DATE,
    report_date=DATE,
    state=STRING,
    disease=STRING,
    note=STRING,
)

REVIEW_SHEETS = record(
    workbook=STRING,
    report_date=DATE,
    sheet=STRING,
    row_num=LONG,
    cells=ArrayType(STRING),
)

PARAMETER_PMFS = record(
    parameter=STRING,
    geo_value=STRING,
    disease=STRING,
    start_date=DATE,
    end_date=DATE,
    reference_date=DATE,
    value=DOUBLES,
)

PMF_UPDATES = record(
    update_id=LONG,
    parameter=STRING,
    geo_value=STRING,
    disease=STRING,
    reference_date=DATE,
    start_date=DATE,
    value=DOUBLES,
)

FIT_DRAWS = record(
    task_id=STRING,
    chain=LONG,
    iteration=LONG,
    reports=DOUBLES,
    imputed_reports=DOUBLES,
    obs_reports=DOUBLES,
    rt=DOUBLES,
    growth=DOUBLES,
)

FIT_DATES = record(task_id=STRING, parameter=STRING, time=INT, date=DATE)

SAMPLER_STEPS = record(
    task_id=STRING,
    chain=LONG,
    warmup=BOOLEAN,
    iteration=LONG,
    accept_stat=DOUBLE,
    treedepth=INT,
    divergent=BOOLEAN,
)

_CELL = {"task_id": STRING, "_variable": STRING, "time": INT, "reference_date": DATE}
_LABELS = {"geo_value": STRING, "model": STRING, "disease": STRING}

SAMPLES = record(
    **_CELL, _draw=LONG, _chain=LONG, _iteration=LONG, value=DOUBLE, **_LABELS
)

SUMMARIES = record(
    **_CELL,
    _width=DOUBLE,
    value=DOUBLE,
    _lower=DOUBLE,
    _upper=DOUBLE,
    _point=STRING,
    _interval=STRING,
    **_LABELS,
)

DIAGNOSTICS = record(
    task_id=STRING,
    diagnostic=STRING,
    value=DOUBLE,
    job_id=STRING,
    disease=STRING,
    geo_value=STRING,
    model=STRING,
)

# One record per task started by a run. Fields unavailable to that run are null.
STARTED = record(
    task_id=STRING,
    job_id=STRING,
    output_container=STRING,
    request_id=LONG,
    kind=STRING,
    requested_at=UTC_TIME,
    n_excluded=LONG,
    rt_mean=DOUBLE,
)

METADATA = record(
    task_id=STRING,
    job_id=STRING,
    model=STRING,
    disease=STRING,
    geo_value=STRING,
    **dict.fromkeys(TASK_DATES, STRING),
    data_path=STRING,
    exclusions_path=STRING,
    exclusions_blob_container=STRING,
    low_case_count_threshold=INT,
    samples_path=STRING,
    summaries_path=STRING,
    diagnostics_path=STRING,
    run_at=STRING,
)
