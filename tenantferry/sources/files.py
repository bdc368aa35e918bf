"""Small control files on shared storage that exactly one writer can create."""

from __future__ import annotations

import json
import os
import uuid
from urllib.parse import unquote, urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def create_records(spark: SparkSession, location: str, records: list[dict]) -> bool:
    """Create a file of JSON lines in one step; False if a file of that name exists already.

    The records are written under another name first, so no reader ever sees a part of them, and the
    file system then decides who gets the name: by a hard link on local disks, where a rename would
    replace the other file, and by a rename that refuses to replace elsewhere.
    """
    context = spark.sparkContext
    jvm, conf = context._jvm, context._jsc.hadoopConfiguration()
    fs = jvm.org.apache.hadoop.fs.Path(location).getFileSystem(conf)
    target = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(location))
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
    fs.mkdirs(target.getParent())
    out = fs.create(draft, False)
    out.write(bytearray("".join(json.dumps(r) + "\n" for r in records).encode()))
    out.close()
    try:
        if fs.getUri().getScheme() == "file":
            os.link(*(unquote(urlparse(p.toUri().toString()).path) for p in (draft, target)))
        else:
            how = context._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(draft, target, how)
    except FileExistsError:
        return False
    except Py4JJavaError as failed:
        if "FileAlreadyExists" not in failed.java_exception.getClass().getName():
            raise
        return False
    finally:
        fs.delete(draft, False)
    return True
