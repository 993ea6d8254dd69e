"""The manifest that grows as files land. File names and contents are made up."""

from __future__ import annotations

import hashlib
from pathlib import Path

from areatally.streaming.downloads import update_manifest


def test_a_second_run_reads_only_new_files(spark, scratch):
    landed = Path(scratch, "landed")

    def land(name: str, content: bytes) -> None:
        (landed / name).parent.mkdir(parents=True, exist_ok=True)
        (landed / name).write_bytes(content)

    def manifest() -> dict:
        rows = update_manifest(spark, str(landed), f"{scratch}/manifest", f"{scratch}/checkpoint").collect()
        assert len({r.path for r in rows}) == len(rows)
        return {(r.category, r.file): (r.bytes, r.sha256) for r in rows}

    def digest(content: bytes) -> tuple[int, str]:
        return len(content), hashlib.sha256(content).hexdigest()

    land("core/a.zip", b"abc")
    land("maps/c.zip", b"")
    land("maps/d.zip", b"d")
    first = {("core", "a.zip"): digest(b"abc"), ("maps", "d.zip"): digest(b"d")}
    assert manifest() == first
    # Had the second run read this file again, its new digest would show.
    (landed / "core/a.zip").write_bytes(b"changed")
    land("core/b.zip", b"b")
    assert manifest() == first | {("core", "b.zip"): digest(b"b")}
    assert manifest() == first | {("core", "b.zip"): digest(b"b")}
