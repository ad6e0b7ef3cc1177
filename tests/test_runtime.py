"""Tests that a long-running session returns native memory freed by earlier steps to the OS."""

import mmap
import sys

from tillsight.runtime import materialize

BLOCK_BYTES = 2**16


def get_resident_fraction(pid: int, blocks: list[int]) -> float:
    """Return the fraction of blocks whose middle page is resident, according to the process's Linux pagemap."""
    with open(f"/proc/{pid}/pagemap", "rb", buffering=0) as pagemap:

        def is_resident(address: int) -> bool:
            pagemap.seek(address // mmap.PAGESIZE * 8)
            return int.from_bytes(pagemap.read(8), sys.byteorder) >= 2**63

        return sum(is_resident(block + BLOCK_BYTES // 2) for block in blocks) / len(
            blocks
        )


def test_materialize_releases_freed_jvm_native_memory(spark):
    jvm_platform = spark._jvm.org.apache.spark.unsafe.Platform
    pid = int(spark._jvm.java.io.File("/proc/self").getCanonicalFile().getName())
    blocks = [jvm_platform.allocateMemory(BLOCK_BYTES) for _ in range(1000)]
    for block in blocks:
        jvm_platform.setMemory(block, 1, BLOCK_BYTES)
    # Keep every tenth block allocated so the allocator cannot trim the heap on its own.
    live_blocks = blocks[9::10]
    freed_blocks = [block for i, block in enumerate(blocks) if i % 10 < 9]
    for block in freed_blocks:
        jvm_platform.freeMemory(block)

    resident_before = get_resident_fraction(pid, freed_blocks)
    materialized_df = materialize(spark.range(3))
    resident_after = get_resident_fraction(pid, freed_blocks)
    for block in live_blocks:
        jvm_platform.freeMemory(block)
    assert resident_before > 0.9 and resident_after < 0.5
    assert sorted(row.id for row in materialized_df.collect()) == [0, 1, 2]
