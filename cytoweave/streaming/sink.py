"""Exactly-once streaming sink for versioned outputs."""

from collections import deque
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cytoweave.sources import files
from cytoweave.sources.outputs import Draft
from cytoweave.sources.scratch import scratch_scope

# Number of recent versions whose tables are retained for in-flight readers.
RETAINED_VERSIONS = 8


class Pruner:
    """Deletes tables written by this process once no retained version references them.

    Tables written by earlier processes are never deleted; `Output.superseded_folders` lists the unused ones.
    """

    def __init__(self, kept_versions: int = RETAINED_VERSIONS):
        self._in_use = deque(maxlen=kept_versions)
        self._own: dict[str, set[str]] = {}

    def after_publishing(self, draft: Draft) -> None:
        self._in_use.append(
            {folder for table in draft.tables for folder in draft.folders(table)}
        )
        self._own[draft.folder] = {
            files.join(draft.folder, table) for table in draft.tables
        } & self._in_use[-1]
        for version_folder, table_folders in list(self._own.items()):
            unreferenced = table_folders.difference(*self._in_use)
            table_folders -= unreferenced
            for folder in unreferenced if table_folders else [version_folder]:
                files.remove_owned_folder(draft.spark, folder)
            if not table_folders:
                del self._own[version_folder]


def build_versioned_writer(
    stream_df: DataFrame, path: str, process_batch: Callable[[DataFrame, Draft], None]
) -> DataStreamWriter:
    """Build a writer that publishes one version of `path` per micro-batch; the caller sets a trigger and starts it.

    All tables changed by `process_batch` are committed atomically with the batch id. If Spark replays
    a committed batch after a crash, the stored id causes it to be skipped. The streaming checkpoint
    is stored inside the output, because batch ids are only meaningful relative to that checkpoint.
    """
    pruner = Pruner()

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = Draft(stream_df.sparkSession, path, extend=True)
        if batch_id > draft.facts.get("batch_id", -1):
            with scratch_scope(draft.spark):
                process_batch(batch_df, draft)
            draft.publish(batch_id=batch_id)
            pruner.after_publishing(draft)

    return stream_df.writeStream.option(
        "checkpointLocation", files.join(path, "_stream")
    ).foreachBatch(commit_batch)
