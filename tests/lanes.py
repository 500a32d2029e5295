"""Reference implementation of file interleaving in a single-machine data loader."""

from collections import defaultdict, deque


def reference_interleave(records, num_lanes):
    """Yield (record_id, lane) pairs, reading from the lanes in round-robin order.

    Files are queued in order of first appearance in ``records``.
    """
    files = defaultdict(deque)
    for row in records:
        files[row["file_name"]].append(row["record_id"])
    pending_files = deque(files.values())
    lanes = [None] * num_lanes
    while pending_files or any(lanes):
        for lane in range(num_lanes):
            if lanes[lane] is None and pending_files:
                lanes[lane] = pending_files.popleft()
            if lanes[lane]:
                yield lanes[lane].popleft(), lane
            else:
                lanes[lane] = None
