from collections import defaultdict

import pytest

from floortally.llm.lines import apply_line_bitmaps, keep_bitmaps
from tests.llm.corpora import Texts, index_by_id, make_dirty_documents

FOOTER = "All rights reserved by nobody"
TWENTY, NINETEEN = "é" * 20, "é" * 19

TEXTS = {
    1: f"{FOOTER}\nown line of the first one\n{TWENTY}\n{NINETEEN}",
    2: f" {FOOTER.upper()}\t\r\n{TWENTY}\n{NINETEEN}\n",
    3: f"{TWENTY}\n{NINETEEN}\n{TWENTY}\n{TWENTY.upper()}",
    4: None,
    5: "",
    6: "in only two documents, but often\n" * 3,
    7: "in only two documents, but often",
    -8: "\n".join(
        FOOTER if n % 700 in (0, 63, 64) else f"line {n} of a long text"
        for n in range(30_000)
    ),
    **{100 + i: FOOTER for i in range(60)},
    200: f"{FOOTER}\n{FOOTER}",
}


def brute_force_line_dedup(texts: Texts) -> Texts:
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            doc_ids_by_line[line.encode().strip().lower().decode()].add(doc_id)

    def should_keep(doc_id: int, line: str) -> bool:
        key = line.encode().strip().lower().decode()
        return (
            len(key) < 20
            or len(doc_ids_by_line[key]) < 3
            or doc_id == max(doc_ids_by_line[key])
        )

    return {
        doc_id: text
        and "\n".join(line for line in text.split("\n") if should_keep(doc_id, line))
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("stretch_rows", [2, 10_000])
def test_line_dedup_matches_brute_force_across_batch_sizes(spread_out, stretch_rows):
    spread_out.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", stretch_rows)
    texts = TEXTS if stretch_rows > 2 else TEXTS | {-8: TEXTS[-8][:2000]}
    docs = make_dirty_documents(spread_out, texts)
    bitmaps = keep_bitmaps(docs, stretch_rows=stretch_rows)
    deduped_df = apply_line_bitmaps(docs, bitmaps)
    bitmaps_by_id = index_by_id(bitmaps)
    assert deduped_df.columns == docs.columns
    assert {
        doc_id: row.text for doc_id, row in index_by_id(deduped_df).items()
    } == brute_force_line_dedup(texts)
    assert (
        bitmaps_by_id[1][1:] == (2, {0: ~0b101})
        and not {3, 4, 5, 6, 7, 200} & bitmaps_by_id.keys()
    )
    assert -1 not in bitmaps_by_id[-8].keep_bitmap.values()


def test_line_dedup_handles_empty_input(spark):
    docs = make_dirty_documents(spark, {})
    assert apply_line_bitmaps(docs, keep_bitmaps(docs)).count() == 0
