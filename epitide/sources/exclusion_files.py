"""Read and write review exclusions as CSV, with one file per exclusion kind and report date."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, substring

from epitide.errors import OutputExists
from epitide.sources import schemas
from epitide.sources.outputs import NO_LOCAL_CHECKSUMS, OutputFolder, writing
from epitide.sources.storage import Storage, join
from epitide.sources.tables import no_rows

_EXCLUSION_SCHEMA = schemas.record(
    kind=schemas.STRING,
    report_date=schemas.DATE,
    state=schemas.STRING,
    disease=schemas.STRING,
    reference_date=schemas.DATE,
    type=schemas.STRING,
)
_SORT_COLUMNS = ("state", "disease", "reference_date", "type")
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
_KEEP_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Use a nullValue that cannot occur in text, so unquoted empty fields are null but quoted ones aren't.
_STRICT_READ_OPTIONS = {
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
    "nullValue": "\0",
}


@dataclass(frozen=True)
class ExclusionFileSpec:
    """Location and column mapping (CSV header -> exclusion column) for one kind of file."""

    kind: str
    folder: str
    suffix: str
    columns: dict[str, str]

    def path(self, out: OutputFolder, report_date: date) -> str:
        """Return the file path for a report date."""
        return out.path(self.folder, f"{report_date}{self.suffix}")

    def write(
        self,
        out: OutputFolder,
        exclusions: DataFrame,
        reports: Collection[date],
        overwrite: bool,
        filed_under: str = "report_date",
    ) -> None:
        """Write one sorted CSV per date in `reports`, header-only if it has no exclusions.

        Each report covers one week's spreadsheet rows and is written as a single file so it can be
        edited manually. Spark writes all files to a staging directory, then each is moved to its
        final path in one step. `filed_under` names the column that assigns each row to a report.
        """
        storage = Storage(out.spark)
        sort_cols = [name for name in _SORT_COLUMNS if name in self.columns.values()]
        sorted_df = (
            exclusions.where(col("kind") == self.kind)
            .withColumn("report", col(filed_under))
            .where(col("report").isin(list(reports)))
            .repartition("report")
            .sortWithinPartitions("report", *sort_cols)
            .select(
                "report",
                *(col(name).alias(header) for header, name in self.columns.items()),
            )
        )
        with writing(out.path(self.folder)):
            staging_dir = join(
                storage.temporary_folder(out.root, "_staging"), self.kind
            )
            writer = sorted_df.write.options(maxRecordsPerFile=0, **NO_LOCAL_CHECKSUMS)
            writer.partitionBy("report").csv(
                staging_dir, **_CSV_OPTIONS, **_KEEP_WHITESPACE_OPTIONS
            )
            for report in reports:
                partition_dir = join(staging_dir, f"report={report}")
                if not storage.exists(partition_dir):
                    storage.write_text(
                        join(partition_dir, "header.csv"), ",".join(self.columns) + "\n"
                    )
                (file_name,) = storage.names(partition_dir)
                storage.move(
                    join(partition_dir, file_name), self.path(out, report), overwrite
                )

    def read(self, out: OutputFolder, reports: Collection[date]) -> DataFrame:
        """Read the exclusions for `reports`, adding a `path` relative to the output directory."""
        spark = out.spark
        header_by_column = {name: header for header, name in self.columns.items()}
        if not reports:
            return no_rows(spark, _EXCLUSION_SCHEMA).withColumn("path", lit(""))
        schema = schemas.record(
            **{h: _EXCLUSION_SCHEMA[n].dataType for h, n in self.columns.items()}
        )
        paths = [self.path(out, report) for report in reports]
        raw_df = spark.read.csv(paths, schema, **_CSV_OPTIONS, **_STRICT_READ_OPTIONS)
        file_name = col("_metadata.file_name")
        column_exprs = {
            "kind": lit(self.kind),
            "report_date": substring(file_name, 1, 10),
        }
        column_exprs |= {
            column: col(header) for column, header in header_by_column.items()
        }
        return raw_df.select(
            *(
                column_exprs.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
                for f in _EXCLUSION_SCHEMA
            ),
            concat(lit(f"{self.folder}/"), file_name).alias("path"),
        )


_DATE_COLUMNS = {"reference_date": "reference_date", "report_date": "report_date"}
POINT_FILE = ExclusionFileSpec(
    "point",
    "outliers-v2",
    ".csv",
    {**_DATE_COLUMNS, "state": "state", "disease": "disease"},
)
LEGACY_FILE = ExclusionFileSpec(
    "legacy",
    "outliers-legacy",
    ".csv",
    {**_DATE_COLUMNS, "geo_value": "state", "pathogen": "disease"},
)
STATE_FILE = ExclusionFileSpec(
    "state",
    "state_exclusions",
    "_state_exclusions.csv",
    {"state_abb": "state", "pathogen": "disease", "type": "type"},
)


def check_outputs_absent(out: OutputFolder, paths: Sequence[str]) -> None:
    """Raise `OutputExists` if any of `paths` exists. Call this before writing any output."""
    existing_paths = list(filter(Storage(out.spark).exists, paths))
    if existing_paths:
        raise OutputExists(", ".join(existing_paths))
