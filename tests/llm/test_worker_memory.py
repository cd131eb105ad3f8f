"""Workers are reused across jobs, so a job must not leak memory."""

import mmap
import random
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pyarrow as pa

from evenbooks.llm.queries import resolve_tokenizer_file
from evenbooks.llm.tokens import Encoder


def resident_megabytes_after_each_job(jobs: int) -> list[float]:
    rng, rss_mb = random.Random(0), []
    texts = [
        " ".join("".join(rng.choices("qxzjkvwy", k=9)) for _ in range(1000))
        for _ in range(200)
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    tokenizer_definition = Path(resolve_tokenizer_file()).read_text(encoding="utf-8")
    for _ in range(jobs):
        assert sum(
            map(len, Encoder(tokenizer_definition).encode_batches([batch], end_id=0))
        ) == len(texts)
        rss_mb.append(
            int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE / 1e6
        )
    return rss_mb


def test_repeated_tokenization_does_not_leak_worker_memory():
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        rss_mb = executor.submit(resident_megabytes_after_each_job, 12).result()
    assert min(rss_mb[-3:]) - max(rss_mb[:3]) < 80
