"""Sets that reach the similarity join in different batches."""

import numpy as np
import pyarrow as pa

from showpulse.llm.similar_sets import index_sets, tie_entries

# Made up: a and b differ in their last word.  The far text agrees with both in every index entry that they share.
COMMON = "stentos padismo lodis kaqun vurati katos stentomo stendisk dera panelmo panelti karan"
A, B, FAR = (f"{COMMON} {end}" for end in ("katos kara panelmo dedis vutok", "katos kara panelmo dedis stenras",
                                           "stennels dedisti karamo panel vuto"))


def test_all_sets_of_an_entry_are_tied_to_the_same_one():
    batches = [pa.RecordBatch.from_arrays([pa.array(texts)], ["text"]) for texts in ([A], [FAR, B], [B], [A, FAR])]
    rows = pa.Table.from_batches(index_sets(4, 85)(iter(batches))).combine_chunks()
    rows = rows.take(pa.array(np.argsort(rows.column("entry").to_numpy(), kind="stable")))
    tied = pa.Table.from_batches(tie_entries(iter(rows.to_batches(max_chunksize=3)))).to_pydict()
    heads = {}
    for entry, head in zip(tied["entry"], tied["head"]):
        heads.setdefault(entry, set()).add(head)
    assert heads and all(len(h) == 1 for h in heads.values())
