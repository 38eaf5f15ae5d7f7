"""Read and write the worklist as Latin-1 CSV, the format used for manual editing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws
from pyspark.sql.types import StructType

from hearthmark.functions.text import is_latin1_encodable
from hearthmark.schemas import TABLE_SCHEMAS
from hearthmark.sources.csv_files import read_csv, write_csv
from hearthmark.sources.versions import VersionedFolder

ENCODING = "ISO-8859-1"

# Hadoop's local file system stores a checksum next to each file and would report any manual edit as corruption.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_worklist(worklist_df: DataFrame, folder: VersionedFolder) -> None:
    """Publish the worklist. Rows that cannot be encoded as Latin-1 are quarantined rather than altered."""
    is_encodable = is_latin1_encodable(
        concat_ws(
            "", *(name for name, dtype in worklist_df.dtypes if dtype == "string")
        )
    )
    with folder.new_version() as version:
        write_csv(
            worklist_df.filter(is_encodable).orderBy("line_no"),
            version.path_of("worklist"),
            encoding=ENCODING,
        )
        version.write(quarantine=worklist_df.filter(~is_encodable))


def read_worklist(folder: VersionedFolder) -> DataFrame:
    """Read the latest published worklist, including any manual edits made to its files."""
    schema = StructType.fromDDL(TABLE_SCHEMAS["city_log"])
    return read_csv(
        folder.spark,
        folder.current().path_of("worklist"),
        schema,
        encoding=ENCODING,
        **NO_CHECKSUM_OPTIONS
    )
