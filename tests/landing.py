"""Landed responses written file by file, for tests of streams."""

import os
import tempfile

from pyspark.sql import DataFrame


class Landing:
    """A folder in which responses land, one file for each call of ``land``."""

    def __init__(self):
        self.work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        self.folder = os.path.join(self.work, "landed")
        os.makedirs(self.folder)
        self._count = 0

    def land(self, responses: DataFrame) -> None:
        path = os.path.join(self.work, f"written-{self._count}")
        responses.coalesce(1).write.parquet(path)
        (part,) = (name for name in os.listdir(path) if name.startswith("part-"))
        target = os.path.join(self.folder, f"part-{self._count}.parquet")
        os.link(os.path.join(path, part), target)
        os.utime(target, (1_700_000_000 + 10 * self._count,) * 2)
        self._count += 1
