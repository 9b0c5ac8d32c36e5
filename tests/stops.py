"""Fault injection for failing a job at a chosen table write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from footfall.sources.folders import Folder
from footfall.sources.tables import TableSpec


@contextmanager
def stop_at(spec: TableSpec, published: bool = False) -> Iterator[None]:
    """Fail the enclosed job after it writes a table's files: just before the commit, or just after if ``published``."""
    original_publish = Folder.publish_text

    def publish_with_failure(folder: Folder, relative: str, text: str) -> None:
        is_target_table = folder.path.endswith(f"/{spec.name}")
        if published or not is_target_table:
            original_publish(folder, relative, text)
        if is_target_table:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Folder, "publish_text", publish_with_failure)
        yield
