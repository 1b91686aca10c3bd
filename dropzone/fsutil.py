"""Path spelling and file access used inside tasks.

Paths travel through DataFrames as URI strings spelled the way Spark spells
them: ``file:/abs/dir/name`` for the local file system (unescaped, a single
slash after the scheme) and ``scheme://authority/path`` elsewhere.  Local paths
are handled with :mod:`os`, which can tell a symbolic link from a file; other
schemes go through :mod:`pyarrow.fs`.
"""

from __future__ import annotations

import errno
import hashlib
import os
import posixpath
import re
import shutil
import stat
from dataclasses import dataclass

_SCHEME = re.compile(r"^([A-Za-z][A-Za-z0-9+.\-]*):(//[^/]*)?(.*)$")


@dataclass(frozen=True)
class Location:
    """A root folder: its URI prefix (``file:`` or ``scheme://authority``) and path."""

    prefix: str
    path: str

    @property
    def uri(self) -> str:
        return self.prefix + self.path

    @property
    def is_local(self) -> bool:
        return self.prefix == "file:"

    def child(self, rel_path: str) -> str:
        return self.uri.rstrip("/") + "/" + rel_path


def locate(root: str) -> Location:
    """Normalise a root folder given as a plain path or a URI.

    A plain path is made absolute against the current directory and spelled
    ``file:/...``; a trailing ``/`` and repeated ``/`` are dropped.
    """
    m = _SCHEME.match(root)
    if m and len(m.group(1)) > 1:
        scheme, authority, path = m.group(1).lower(), m.group(2) or "", m.group(3)
        path = posixpath.normpath(path or "/")
        if path.startswith("//"):
            path = "/" + path.lstrip("/")
        if scheme == "file":
            return Location("file:", path)
        return Location(f"{scheme}:{authority}", path)
    return Location("file:", posixpath.normpath(os.path.abspath(root)))


def local_path(uri: str) -> str | None:
    """The OS path of a ``file:`` URI (or of a plain path), else None."""
    if uri.startswith("file://"):
        rest = uri[len("file://"):]
        return rest if rest.startswith("/") else "/" + rest.split("/", 1)[-1]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    if _SCHEME.match(uri) and len(uri.split(":", 1)[0]) > 1:
        return None
    return uri


def is_inside(inner: str, outer: str) -> bool:
    """True when folder ``inner`` equals ``outer`` or lies below it."""
    a, b = locate(inner), locate(outer)
    if a.prefix != b.prefix:
        return False
    base = b.path.rstrip("/")
    return a.path == b.path or a.path.startswith(base + "/")


def resolved(folder: str) -> str:
    """A local folder with its symbolic links followed; other folders as they are."""
    loc = locate(folder)
    return os.path.realpath(loc.path) if loc.is_local else loc.uri


# Spark's Hadoop names for S3, which pyarrow knows as plain s3://.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def arrow_fs(uri: str):
    """A ``pyarrow.fs`` file system and the path within it.

    Only scheme and authority choose the file system, so a name may hold
    spaces, ``%`` or ``#``.  ``s3a://`` and ``s3n://`` name the same buckets as
    ``s3://``; HDFS needs the libhdfs library that pyarrow loads.
    """
    from pyarrow import fs as pafs

    lp = local_path(uri)
    if lp is not None:
        return pafs.LocalFileSystem(), lp
    scheme, _, rest = uri.partition("://")
    authority, _, path = rest.partition("/")
    scheme = _ARROW_SCHEMES.get(scheme.lower(), scheme)
    fs, base = pafs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return fs, f"{base.rstrip('/')}/{path}"


def exists_dir(uri: str) -> bool:
    lp = local_path(uri)
    if lp is not None:
        return os.path.isdir(lp)
    from pyarrow import fs as pafs

    fs, p = arrow_fs(uri)
    return fs.get_file_info(p).type == pafs.FileType.Directory


def exists(uri: str) -> bool:
    """Is anything there: a file, a folder or a link, even a dangling one?"""
    lp = local_path(uri)
    if lp is not None:
        return os.path.lexists(lp)
    from pyarrow import fs as pafs

    fs, p = arrow_fs(uri)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def exists_file(uri: str) -> bool:
    lp = local_path(uri)
    if lp is not None:
        return os.path.isfile(lp)
    from pyarrow import fs as pafs

    fs, p = arrow_fs(uri)
    return fs.get_file_info(p).type == pafs.FileType.File


def remove_own_folder(uri: str) -> None:
    """Delete a scratch folder that this process created in the same run."""
    lp = local_path(uri)
    if lp is not None:
        shutil.rmtree(lp, ignore_errors=True)
        return
    fs, p = arrow_fs(uri)
    fs.delete_dir(p)


def read_bytes(uri: str) -> bytes:
    """All bytes of a file, never decompressed or decoded."""
    lp = local_path(uri)
    if lp is not None:
        with open(lp, "rb") as fh:
            return fh.read()
    fs, p = arrow_fs(uri)
    with fs.open_input_stream(p, compression=None) as fh:
        return fh.read()


def write_file(uri: str, data: bytes) -> None:
    """Write a whole file, and the folders above it; a local one appears complete or not at all."""
    lp = local_path(uri)
    if lp is not None:
        os.makedirs(os.path.dirname(lp), exist_ok=True)
        part = part_name(lp)
        with open(part, "wb") as fh:
            fh.write(data)
        os.replace(part, lp)
        return
    fs, p = arrow_fs(uri)
    fs.create_dir(posixpath.dirname(p), recursive=True)
    with fs.open_output_stream(p) as fh:
        fh.write(data)


# Concurrent calls one task makes against a remote store, where each call
# waits on the network; local calls run one at a time.
REMOTE_IO_THREADS = 16


def io_map(fn, items, remote: bool):
    """``[fn(x) for x in items]``, with the calls overlapped for remote stores.

    Results keep the order of ``items``.
    """
    items = list(items)
    threads = REMOTE_IO_THREADS if remote else 1
    if threads <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=min(threads, len(items))) as pool:
        return list(pool.map(fn, items))


def is_remote(uri: str) -> bool:
    return local_path(uri) is None


def error_text(exc: BaseException) -> str:
    return f"{type(exc).__name__}: {exc}"


def part_name(path: str) -> str:
    """Where the copy of a file grows: a short hidden name beside it.

    It is the same for every attempt, so one that was killed leaves nothing
    that the next does not overwrite and rename.
    """
    folder, name = posixpath.split(path)
    return f"{folder}/.{hashlib.sha256(name.encode('utf-8', 'surrogateescape')).hexdigest()[:24]}.part"


class Mover:
    """Moves single files for the mover tasks, remembering which folders are links.

    ``root`` is the source root; every folder between it and a file is checked
    so that a path passing through a symbolic link is refused rather than
    followed out of the tree.
    """

    def __init__(self, root: str, copies: bool = False, overwrite: bool = True):
        self.root, self.overwrite = locate(root), overwrite
        self.copies = copies  # never rename: source and target are stores of their own
        self._link_cache: dict[str, bool] = {}

    def _is_link(self, p: str) -> bool:
        hit = self._link_cache.get(p)
        if hit is None:
            try:
                hit = stat.S_ISLNK(os.lstat(p).st_mode)
            except OSError:
                hit = False
            self._link_cache[p] = hit
        return hit

    def through_link(self, rel_path: str) -> bool:
        if not self.root.is_local:
            return False
        cur = self.root.path
        parts = rel_path.split("/")
        for i, seg in enumerate(parts):
            cur = cur.rstrip("/") + "/" + seg
            if i < len(parts) - 1:
                if self._is_link(cur):
                    return True
            else:
                try:
                    return stat.S_ISLNK(os.lstat(cur).st_mode)
                except OSError:
                    return False
        return False

    def move(self, src_uri: str, dst_uri: str, size: int | None):
        """Move one file; returns (status, error, replaced).  Every failure is a status, never an exception."""
        src, dst = local_path(src_uri), local_path(dst_uri)
        if src is None or dst is None:
            return self._move_between_stores(src_uri, dst_uri, size)
        try:
            st = os.lstat(src)
        except OSError as exc:
            try:
                dst_st = os.stat(dst)
                if isinstance(exc, FileNotFoundError) and stat.S_ISREG(dst_st.st_mode) and (size is None or dst_st.st_size == size):
                    return "already_moved", None, None
            except OSError:
                pass
            return "failed", error_text(exc), None
        if not stat.S_ISREG(st.st_mode):
            return "failed", f"refused: '{src}' is not a regular file", None
        replaced = os.path.lexists(dst)
        try:
            if replaced and not self.overwrite:
                if not os.path.samestat(st, os.lstat(dst)):
                    return "failed", f"refused: '{dst}' exists", None
                os.unlink(src)  # an earlier attempt was killed between giving the new name and taking the old
                return "moved", None, False
            os.makedirs(os.path.dirname(dst), exist_ok=True)
            if not self.copies:
                try:
                    self._rename(src, dst)
                    return "moved", None, replaced
                except OSError as exc:
                    if exc.errno != errno.EXDEV:
                        raise
            # Between stores a move is a copy and a delete.  The target gets its name once all bytes are there.
            part = part_name(dst)
            shutil.copyfile(src, part)
            shutil.copystat(src, part)
            if os.path.getsize(part) != st.st_size:
                os.unlink(part)
                return "failed", f"target has a different size after copy; source kept: '{src}'", replaced
            self._rename(part, dst)
            os.unlink(src)
        except OSError as exc:
            return "failed", error_text(exc), replaced
        return "moved", None, replaced

    def _rename(self, old: str, new: str) -> None:
        if self.overwrite:
            os.replace(old, new)
        else:  # unlike a rename, a link fails if the name is taken meanwhile
            os.link(old, new)
            os.unlink(old)

    def _move_between_stores(self, src_uri: str, dst_uri: str, size: int | None):
        from pyarrow import fs as pafs

        replaced = None
        try:
            (source, src), (target, dst) = arrow_fs(src_uri), arrow_fs(dst_uri)
            info = source.get_file_info(src)
            there = target.get_file_info(dst)
            if info.type == pafs.FileType.NotFound:
                if there.type == pafs.FileType.File and (size is None or there.size == size):
                    return "already_moved", None, None
                return "failed", f"FileNotFoundError: '{src_uri}'", None
            if info.type != pafs.FileType.File:
                return "failed", f"refused: '{src_uri}' is not a regular file", None
            replaced = there.type != pafs.FileType.NotFound
            if replaced and not self.overwrite:
                return "failed", f"refused: '{dst_uri}' exists", None
            target.create_dir(posixpath.dirname(dst), recursive=True)
            if source.equals(target):
                source.move(src, dst)
                return "moved", None, replaced
            # The target gets its name once all bytes are there; only then does the source go.
            part = part_name(dst)
            pafs.copy_files(src, part, source_filesystem=source, destination_filesystem=target)
            if target.get_file_info(part).size != info.size:
                target.delete_file(part)
                return "failed", f"target has a different size after copy; source kept: '{src_uri}'", replaced
            target.move(part, dst)
            source.delete_file(src)
            return "moved", None, replaced
        except (OSError, ValueError) as exc:  # pyarrow's own errors are both
            return "failed", error_text(exc), replaced
