"""Lines of a named member of every zip archive in a folder.

Each archive is one row of Spark's ``binaryFile`` source, so archives are
spread over tasks and each task opens only its own archives with Python's
``zipfile``; members are never gathered on the driver.
"""

from __future__ import annotations

import io
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

MEMBER_LINES_SCHEMA = "archive string, member string, line_no bigint, line string"


def member_lines(content: bytes, member: str, encoding: str = "utf-8") -> list[str]:
    """Lines of ``member`` (split on '\\n'; a final newline ends the last line)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        if member not in z.namelist():
            return []
        text = z.read(member).decode(encoding)
    lines = text.split("\n")
    if lines and lines[-1] == "":
        lines.pop()
    return lines


def read_zip_members(spark: SparkSession, folder: str, member: str, file_glob: str = "*.zip") -> DataFrame:
    """One row per line of ``member`` in each archive under ``folder`` (searched recursively)."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )

    def extract(batches):
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                for i, line in enumerate(member_lines(bytes(content), member), start=1):
                    rows.append((path, member, i, line))
            yield pd.DataFrame(rows, columns=["archive", "member", "line_no", "line"])

    return files.mapInPandas(extract, MEMBER_LINES_SCHEMA)
