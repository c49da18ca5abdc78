"""One file out of the ordered parts that a distributed write leaves.

Tasks write the parts side by side.  Joining them copies bytes from stream to stream, so
it needs no memory for the content, but it takes as long as one reader and writer need.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def write_single_file(lines: DataFrame, path: str, heading: str | None = None, replace: bool = False) -> str:
    """Write ``lines`` (one text column, in the order of its partitions) to the file ``path``, under ``heading``.

    The file appears once it is complete.  An existing one is an error, unless ``replace`` is set.
    """
    spark = lines.sparkSession
    hadoop, settings = spark._jvm.org.apache.hadoop, spark._jsc.hadoopConfiguration()
    parts, target = hadoop.fs.Path(f"{path}.parts-{uuid.uuid4().hex}"), hadoop.fs.Path(path)
    files = target.getFileSystem(settings)
    if files.exists(target) and not replace:
        raise FileExistsError(path)
    lines.write.text(parts.toString())
    whole = target if replace else hadoop.fs.Path(parts, "whole")
    out = files.create(whole, replace)
    try:
        if heading is not None:
            out.write(bytearray(f"{heading}\n".encode()))
        for name in sorted(f.getPath().getName() for f in files.listStatus(parts)):
            if name.startswith("part-"):
                part = files.open(hadoop.fs.Path(parts, name))
                hadoop.io.IOUtils.copyBytes(part, out, settings, False)
                part.close()
    finally:
        out.close()
    if not replace and not files.rename(whole, target):
        raise OSError(f"could not move the file to {path}")
    files.delete(parts, True)  # made above
    return path
