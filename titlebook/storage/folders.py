"""Folder operations on any file system that Spark can write to."""

import posixpath
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark's readers skip names that start with an underscore.
ATTEMPT = "_attempt"
VERSION_PREFIX = "edition-"


class Location:
    """A file or folder, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._handle).toString()

    def uri(self) -> str:
        """Return the fully qualified URI, with special characters escaped."""
        return self._files.makeQualified(self._handle).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def children(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._handle)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def read_text(self) -> str:
        stream = self._files.open(self._handle)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def read_start(self, size: int) -> bytes:
        """Read up to the first ``size`` bytes, decompressing based on the file extension."""
        codec_factory = (
            self.spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory
        )
        codec = codec_factory(self._files.getConf()).getCodec(self._handle)
        stream = self._files.open(self._handle)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            return bytes(stream.readNBytes(size))
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        stream = self._files.create(self._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def move_to(self, target: "Location") -> None:
        """Rename to a path that must not exist yet."""
        require_paths_absent(self.spark, target.path)
        if not self._files.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")


class OwnFolder(Location):
    """A folder created by the current run. A run may delete only the folders it created."""

    @classmethod
    def under(cls, parent: Location, prefix: str) -> "OwnFolder":
        """Return a uniquely named subfolder of ``parent``, which is created on first write."""
        return cls(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._handle, True)


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast if any path exists. Spark's writers only check after running every shuffle."""
    for path in paths:
        if Location(spark, path).exists():
            raise FileExistsError(f"{path} already exists")


@contextmanager
def attempt_in(folder: Location) -> Iterator[Location]:
    """Yield a unique staging path inside ``folder`` that is hidden from readers.

    Anything left in the staging folder is deleted on exit. Cleanup is skipped only if the process
    is killed or interrupted.
    """
    staging_folder = OwnFolder.under(folder, ATTEMPT)
    try:
        yield staging_folder / "output"
    except Exception:
        staging_folder.remove()
        raise
    staging_folder.remove()


def publish(target: Location, write_fn: Callable[[str], object]) -> OwnFolder:
    """Call ``write_fn`` on a staging folder, then rename that folder to ``target``.

    The target appears only once it is complete, so a failed job can be retried safely.
    Requires a file system with atomic renames and a single writer per target.
    """
    require_paths_absent(target.spark, target.path)
    with attempt_in(
        Location(target.spark, posixpath.dirname(target.path) or ".")
    ) as staging:
        write_fn(staging.path)
        staging.move_to(target)
    return OwnFolder(target.spark, target.path)


class VersionFolders:
    """Numbered version subfolders under a base location. The highest number is the latest."""

    def __init__(self, place: Location, prefix: str = VERSION_PREFIX):
        self._place = place
        self._prefix = prefix

    def _highest(self) -> int:
        names = [
            name for name in self._place.children() if name.startswith(self._prefix)
        ]
        return max((int(name.removeprefix(self._prefix)) for name in names), default=0)

    def _numbered(self, version: int) -> Location:
        return self._place / f"{self._prefix}{version:08d}"

    def latest(self) -> Location | None:
        version = self._highest()
        return self._numbered(version) if version else None

    def next(self) -> Location:
        return self._numbered(self._highest() + 1)


def resolve_published_folder(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest version at ``path``, regardless of which run published it."""
    latest_version = VersionFolders(Location(spark, path)).latest()
    if latest_version is None:
        raise FileNotFoundError(f"nothing is published at {path}")
    return latest_version.path


class VersionedOutput:
    """A versioned output that any writer can replace atomically.

    Each version is a numbered subfolder; :func:`resolve_published_folder` finds the current one.
    A new version fully replaces the previous one, and a failed write leaves the output unchanged.

    Only the last ``keep`` versions published by this instance are retained, so an active reader
    remains valid for ``keep - 1`` overwrites. Versions from earlier runs are superseded but left
    on disk.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 3):
        if keep < 1:
            raise ValueError("keep must be at least 1")
        self.location = Location(spark, path)
        self._keep = keep
        self._published: deque[OwnFolder] = deque()

    def current(self) -> Location | None:
        """Return the latest version's folder, or None if nothing has been published."""
        return VersionFolders(self.location).latest()

    def publish(
        self, write_fn: Callable[[str], object], overwrite: bool = False
    ) -> None:
        """Publish the next version using ``write_fn``. Requires ``overwrite`` if one exists."""
        if self.current() and not overwrite:
            raise FileExistsError(f"{self.location.path} already holds an output")
        self._published.append(publish(VersionFolders(self.location).next(), write_fn))
        while len(self._published) > self._keep:
            self._published.popleft().remove()
