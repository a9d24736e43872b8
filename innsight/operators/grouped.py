"""Pure pandas steps that run inside grouped Spark tasks.

These two steps are sequential by nature (each decision depends on the ones
before it in the same group), so Spark hands each group to one of them via
``applyInPandas``. The module holds only pandas and standard-library code
and is registered to be pickled by value, so executors run it even where the
package itself is not installed.
"""

from __future__ import annotations

import heapq
import sys

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

URGENT = ("Critical", "High")


def greedy_accept(pdf: pd.DataFrame) -> pd.DataFrame:
    """Accept stays in (request_ts, request_id) order unless they overlap an already accepted one."""
    pdf = pdf.sort_values(["request_ts", "request_id"], kind="mergesort")
    taken: list[tuple] = []
    ok = []
    for ci, co in zip(pdf["check_in_date"], pdf["check_out_date"]):
        free = all(not (ci < t_out and t_in < co) for t_in, t_out in taken)
        ok.append(free)
        if free:
            taken.append((ci, co))
    return pd.DataFrame({"request_id": pdf["request_id"].to_numpy(), "ok": ok})


def assign_least_loaded(reqs: pd.DataFrame, staff: pd.DataFrame, unassigned_text: str) -> pd.DataFrame:
    """Assign requests in batch order to the least-loaded candidate; urgent ones take their assignee out.

    Ties on load go to the earlier hire date, then the smaller employee id.
    A request for an unknown room is not accepted and takes no one.
    """
    heap = [(int(r.load), r.hire_date, int(r.employee_id), r.full_name) for r in staff.itertuples()]
    heapq.heapify(heap)
    reqs = reqs.sort_values(["request_ts", "request_id"], kind="mergesort")
    out = []
    for r in reqs.itertuples():
        if not r.known_room:
            out.append((r.request_id, r.room_id, False, None, None, None))
            continue
        priority = r.priority if isinstance(r.priority, str) else "Medium"
        if heap:
            load, hire, emp, name = heapq.heappop(heap)
            if priority not in URGENT:
                heapq.heappush(heap, (load + 1, hire, emp, name))
            out.append((r.request_id, r.room_id, True, priority, emp, name))
        else:
            out.append((r.request_id, r.room_id, True, priority, None, unassigned_text))
    frame = pd.DataFrame(out, columns=["request_id", "room_id", "accepted", "priority", "assigned_to",
                                       "assigned_name"])
    for col in ("request_id", "room_id", "assigned_to"):
        frame[col] = frame[col].astype("Int64")
    return frame
