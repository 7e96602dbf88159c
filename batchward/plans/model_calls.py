"""Send diagnosis requests to an LLM from parallel tasks and persist the replies."""

import hashlib
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from batchward.operators.summaries import REQUEST_FIELDS
from batchward.sinks.record_log import AppendOnlyLog
from batchward.sources import files
from batchward.sources.stores import resolve_arrow_location
from batchward.workspace import checkpoint_eagerly

# Takes one request as a dict of its columns and returns the reply's text.
Model = Callable[[dict], str]

_REPLY_COLUMNS = "response_id bigint, received_at timestamp_ntz, diagnosis string"


@dataclass(frozen=True)
class CallPolicy:
    """Concurrency and retry settings for model calls.

    At most ``tasks * threads`` calls are in flight. Each call is tried up to ``attempts`` times,
    with exponential backoff starting at ``backoff_seconds``. Each task persists its replies after
    every ``chunk_size`` requests.
    """

    tasks: int = 8
    threads: int = 4
    attempts: int = 3
    backoff_seconds: float = 1.0
    chunk_size: int = 16


DEFAULT_POLICY = CallPolicy()


def collect_replies(
    requests: DataFrame,
    model_factory: Callable[[], Model],
    reply_log: AppendOnlyLog,
    policy: CallPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Send the requests that have no stored reply, and return every request's reply or ``error``.

    ``model_factory`` is called once per task. A request that exhausts its retries does not fail the
    job and is resent on the next run. Tasks write replies directly through Arrow filesystems, so
    task retries and later runs skip requests with a stored reply. If a task fails, only its current
    chunk is resent; the model can deduplicate those requests by the log's key.
    """
    key = reply_log.key
    log_dir = files.qualify_path(requests.sparkSession, reply_log.path)
    pending_df = (
        reply_log.missing(requests)
        .repartition(policy.tasks, key)
        .sortWithinPartitions(key)
    )
    errors = checkpoint_eagerly(
        pending_df.mapInArrow(
            lambda batches: _process_partition(
                batches, model_factory(), _ReplyChunkStore(log_dir, key), policy
            ),
            f"{key} bigint, error string",
        )
    )
    replies = reply_log.read(f"{key} bigint, {_REPLY_COLUMNS}")
    return (
        requests.drop(*REQUEST_FIELDS)
        .join(replies, key, "left")
        .join(errors, key, "left")
    )


class _ReplyChunkStore:
    """Stores replies in files named by a hash of the request keys so task retries can find them."""

    def __init__(self, directory: str, key: str) -> None:
        self.key = key
        self._system, self._folder = resolve_arrow_location(directory)
        self._system.create_dir(self._folder)

    def unanswered(self, chunk: list[dict]) -> list[dict]:
        while chunk and self._system.get_file_info(self._file(chunk)).is_file:
            replies = pq.read_table(
                self._file(chunk), columns=[self.key], filesystem=self._system
            )
            answered_keys = set(replies[self.key].to_pylist())
            chunk = [
                request for request in chunk if request[self.key] not in answered_keys
            ]
        return chunk

    def store(self, chunk: list[dict], replies: list[dict]) -> None:
        id_cols = {self.key: pa.int64(), "response_id": pa.int64()}
        schema = pa.schema(
            id_cols | {"received_at": pa.timestamp("us"), "diagnosis": pa.string()}
        )
        # Readers skip dot-prefixed files, so they never see a partial write.
        temp_path = f"{self._folder}/.{uuid.uuid4().hex}"
        pq.write_table(
            pa.Table.from_pylist(replies, schema), temp_path, filesystem=self._system
        )
        self._system.move(temp_path, self._file(chunk))

    def _file(self, chunk: list[dict]) -> str:
        keys = str([request[self.key] for request in chunk]).encode()
        return f"{self._folder}/chunk-{hashlib.blake2b(keys, digest_size=16).hexdigest()}.parquet"


def _process_partition(
    batches: Iterable[pa.RecordBatch],
    model: Model,
    reply_store: _ReplyChunkStore,
    policy: CallPolicy,
) -> Iterator[pa.RecordBatch]:
    """Send one partition's requests to the model, persist the replies and yield the errors."""

    def send_request(request: dict) -> dict:
        ids = dict.fromkeys([reply_store.key, "response_id"], request[reply_store.key])
        return ids | _call_with_retries(model, request, policy)

    requests = (request for batch in batches for request in batch.to_pylist())
    error_schema = pa.schema({reply_store.key: pa.int64(), "error": pa.string()})
    with ThreadPoolExecutor(policy.threads) as pool:
        while chunk := list(islice(requests, policy.chunk_size)):
            chunk = reply_store.unanswered(chunk)
            results = list(pool.map(send_request, chunk))
            if replies := [r for r in results if "error" not in r]:
                reply_store.store(chunk, replies)
            yield pa.RecordBatch.from_pylist(
                [r for r in results if "error" in r], error_schema
            )


def _call_with_retries(model: Model, request: dict, policy: CallPolicy) -> dict:
    for attempt in range(policy.attempts):
        if attempt:
            time.sleep(policy.backoff_seconds * 2 ** (attempt - 1))
        try:
            reply = model(request)
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
        else:
            return {
                "received_at": datetime.now(UTC).replace(tzinfo=None),
                "diagnosis": reply,
            }
    return {"error": error}
