"""Test the EOS separator scan on token files with known document lengths."""

import numpy as np
import pyarrow as pa
import pytest

from roadcast.llm.token_files import count_tokens, list_token_files
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_df

EOS_TOKEN_ID = 2


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u2", 2**23)]
)
def test_counts_tokens_across_block_boundaries(spark, tmp_path, dtype, block_tokens):
    token_dir = tmp_path / "flat files 100%"
    token_dir.mkdir()
    # Per file: (document lengths, unterminated tail length). Runs of ID 512 contain the EOS bytes at unaligned offsets.
    layouts = {
        "mixed": ([1, 1, 5, 7, 300, 1, 13, 14], 9),
        "closed": ([7, 7], 0),
        "open": ([], 20),
        "empty": ([], 0),
    }
    expected = []
    for name, (lengths, tail_length) in layouts.items():
        ids = [
            token
            for length in lengths
            for token in [512] * (length - 1) + [EOS_TOKEN_ID]
        ] + [512] * tail_length
        (token_dir / name).write_bytes(
            np.array(ids, dtype).tobytes() + b"\x02" * (name == "mixed")
        )
        sizes = lengths + [tail_length] * bool(tail_length)
        expected += [
            (name, i, sum(sizes[:i]), size, i < len(lengths))
            for i, size in enumerate(sizes)
        ]

    counts_df = count_tokens(
        list_token_files(spark, str(token_dir)), EOS_TOKEN_ID, dtype, block_tokens
    )
    assert_rows_equal(
        counts_df.selectExpr("substring_index(file, '/', -1)", "* EXCEPT (file)"),
        expected,
    )


def test_handles_duplicate_null_and_empty_file_listings(spark, tmp_path):
    path = str(tmp_path / "tokens")
    np.array([5, EOS_TOKEN_ID, 6, 7, EOS_TOKEN_ID], "<u2").tofile(path)
    files_df = make_df(
        spark,
        [(path, 10), (path, 10), (None, 4), ("gone", None)],
        file=pa.string(),
        n_bytes=pa.int64(),
    )
    assert_rows_equal(
        count_tokens(files_df, EOS_TOKEN_ID),
        [(path, 0, 0, 2, True), (path, 1, 2, 3, True)],
    )
    assert count_tokens(files_df.limit(0), EOS_TOKEN_ID).count() == 0
