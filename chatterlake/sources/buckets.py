"""Hash bucketing within partitions, with each file's bucket encoded in its name."""

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column that assigns each row to a bucket at write time. It is not persisted.
BUCKET = "bucket"

_FILE_NAME_PATTERN = re.compile(r"(?:.*/)?part-(\d+)-of-(\d+)-[^/]*")


class Bucket(NamedTuple):
    """A hash bucket containing the keys where ``hash(key) % total == number``."""

    number: int
    total: int

    def __str__(self) -> str:
        return f"{self.number}-of-{self.total}"


def bucket_of_key(key: str, n_buckets: Column) -> Column:
    """Return the bucket for a row's ``key``, in the string format of :class:`Bucket`."""
    return F.concat(F.pmod(F.xxhash64(key), n_buckets), F.lit("-of-"), n_buckets)


def bucket_of_file(path: str) -> Bucket | None:
    """Parse the bucket from a file name; return None if unbucketed (it may contain any key)."""
    match = _FILE_NAME_PATTERN.fullmatch(path)
    return match and Bucket(*map(int, match.groups()))


def to_bucket_file_path(path: str) -> str:
    """Return ``path`` with the bucket moved from its directory name into the file name."""
    return re.sub(rf"{BUCKET}=([^/]*)/part-", r"part-\1-", path)
