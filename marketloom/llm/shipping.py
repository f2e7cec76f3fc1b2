"""Distribute task-built indexes to every executor as files, so no process has to hold them all in memory."""

from pyspark.sql import DataFrame

from marketloom.sources.files import Location
from marketloom.sources.scratch import scratch_path


def distribute_as_files(df: DataFrame) -> list[str]:
    """Write each binary `content` value to a file that Spark fetches once per executor, and return the file names.

    Tasks locate the files with `SparkFiles.get`. Each file has a trailing newline after its content.
    """
    output_dir = Location(df.sparkSession, scratch_path(df.sparkSession))
    # The text writer preserves arbitrary bytes and can commit to any file system that Spark supports.
    df.selectExpr("string(content)").write.options(
        maxRecordsPerFile=1, compression="none"
    ).text(output_dir.path)
    file_names = [
        name for name in output_dir.names("part-*") if (output_dir / name).size()
    ]
    for name in file_names:
        df.sparkSession.sparkContext.addFile((output_dir / name).path)
    return file_names
