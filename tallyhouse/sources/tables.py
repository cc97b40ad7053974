"""Raw table schemas and readers. Business columns are strings, so loads never fail on type conversion."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallyhouse.sources.folders import Folder

# By default, a file stream ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "365000d"

# The columns of the two feeds, in file order.
ORDER_LINE_COLUMNS = (
    "row_id",
    "order_id",
    "order_date",
    "date_key",
    "contact_name",
    "country",
    "city",
    "region",
    "subregion",
    "customer",
    "customer_id",
    "industry",
    "segment",
    "product",
    "license",
    "sales",
    "quantity",
    "discount",
    "profit",
)
SUBSCRIBER_COLUMNS = (
    "customerid",
    "gender",
    "seniorcitizen",
    "partner",
    "dependents",
    "tenuremonths",
    "phoneservice",
    "multiplelines",
    "internetservice",
    "onlinesecurity",
    "onlinebackup",
    "deviceprotection",
    "techsupport",
    "streamingtv",
    "streamingmovies",
    "contract",
    "paperlessbilling",
    "paymentmethod",
    "monthlycharges",
    "totalcharges",
    "churn",
)


def text_schema(columns: Iterable[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in columns])


_UPDATE_METADATA_FIELDS = (
    StructField("update_id", LongType()),
    StructField("changed_at", TimestampType()),
)
SCHEMAS = {
    "raw_order_lines": text_schema(ORDER_LINE_COLUMNS).add(
        "loaded_at", TimestampType()
    ),
    "raw_subscribers": text_schema(SUBSCRIBER_COLUMNS).add(
        "loaded_at", TimestampType()
    ),
    "subscriber_updates": StructType(
        [*_UPDATE_METADATA_FIELDS, *text_schema(SUBSCRIBER_COLUMNS)]
    ),
    "landed_files": text_schema(["file_name", "feed", "file_text"]).add(
        "landed_at", TimestampType()
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a raw table's path under ``data_dir``, either a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def _resolve_table_source(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[str, dict[str, bool]]:
    """Return a table's path and reader options, falling back to the bronze layout: no suffix, a subfolder per load."""
    path = table_path(data_dir, name)
    return (
        (path, {})
        if Folder(spark, path).exists()
        else (f"{data_dir}/{name}", {"recursiveFileLookup": True})
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    path, options = _resolve_table_source(spark, data_dir, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path, **options)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty raw table, used to infer the schema of a derived table before it exists."""
    return spark.read.schema(SCHEMAS[name]).parquet()


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a raw table as a stream. Each Parquet file is processed once, however late it arrives."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    path, options = _resolve_table_source(spark, data_dir, name)
    # A file stream accepts a single file only as a glob pattern.
    return reader.parquet(
        table_path(data_dir, f"{{{name}}}") if Folder(spark, path).is_file() else path,
        **options,
    )
