"""Small-file I/O and scratch space on the cluster's shared file system."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class SharedPath:
    """A path on any Hadoop-compatible file system, for file operations the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def has_matches(self) -> bool:
        """Return whether the path, treated as a glob pattern, matches anything."""
        matches = self._files.globStatus(self._path)
        return matches is not None and len(matches) > 0

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """List the entry names in this folder, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def sizes_of_matches(self) -> dict[str, int]:
        """Return the size in bytes of each entry matching this glob pattern, keyed by name."""
        return {
            status.getPath().getName(): status.getLen()
            for status in self._files.globStatus(self._path) or []
        }

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, content: bytes) -> None:
        """Create the file atomically so readers never see a partial write. Never overwrites an existing file."""
        if self.exists():
            raise FileExistsError(self.uri)
        temp_path = SharedPath(
            self._spark,
            f"{self._path.getParent().toString()}/_draft-{uuid.uuid4().hex}",
        )
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path._path, self._path):
            raise FileExistsError(self.uri)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wordmill-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    path = f"{get_shared_folder(spark)}/wordmill-{purpose}-{uuid.uuid4().hex}"
    folder = SharedPath(spark, path)
    folder.make_folder()
    folder._files.deleteOnExit(folder._path)
    return path


def materialize(
    df: DataFrame, purpose: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to shared storage with the given Parquet ``options`` and read it back.

    The result is computed only once, has its lineage truncated and survives executor loss.
    It also has accurate size statistics, which :func:`wordmill.runtime.joins.lookup` relies on.
    """
    path = create_scratch_folder(df.sparkSession, purpose)
    df.write.mode("append").options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
