import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from rows import ODD, documents
from tokenizers import Tokenizer

from clinicflow.llm.packing import ENTRY_BYTES, WordEncoder, pack, packed_documents, plan_sequences, tokenized_pieces, tokenizer_path
from clinicflow.llm.tables import keyed


def tokens(text, tokenizer):
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")


def check(found, rows, length=2048):
    """Every token of every document has exactly one place, without gaps."""
    tokenizer = Tokenizer.from_file(tokenizer_path())
    want = Counter()
    for doc_id, text in rows:
        ids = tokens(text, tokenizer)
        want.update((doc_id, at // length, at, len(ids[at : at + length]), zlib.crc32(ids[at : at + length].tobytes())) for at in range(0, len(ids), length))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == want
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, size in sorted(places):
            assert offset == end
            end += size
        assert end <= length
    return len(sequences), sum(r.length for r in found) / length


def test_all_tokens_are_packed_tightly(spark, sf01):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()]
    sequences, least = check(packed_documents(spark, sf01).collect(), rows)
    assert sequences <= least * 1.01 + 1


def test_odd_rows_and_empty_table(spark):
    packed = lambda rows: pack(tokenized_pieces(keyed(documents(spark, rows)), tokenizer_path(), 50), 50)
    check(packed(ODD).collect(), [row[:2] for row in ODD], 50)
    assert packed([]).count() == 0


def test_words_are_encoded_as_in_their_text():
    encoder, tokenizer = WordEncoder(tokenizer_path()), Tokenizer.from_file(tokenizer_path())
    texts = ["It's 'll a'!?. x, 12.5% <|endoftext|>. É, Σας ΣΑΣ\x1cfoo\x85bar á İ ǅ ½", "\x00a\x1fb ﻿x ,,, it'S.", "don't! ** ,a, 中文。"]
    for text in [*texts, *(t for _, t, _ in ODD if t)]:
        assert encoder.encode(text) == tokens(text, tokenizer)[:-1].tobytes()


def test_equal_sequences_are_planned_as_if_one_by_one():
    rng = random.Random(1)
    for _ in range(30):
        counts = {size: rng.choice([1, 2, 5, 40]) for size in rng.sample(range(1, 33), 12)}
        plan, left = plan_sequences(counts, 32), dict(counts)
        assert all(sum(s * n for s, n in contents.items()) <= 32 for contents, _ in plan)
        for contents, times in plan:
            for _ in range(times):
                assert plan_sequences({s: n for s, n in left.items() if n}, 32)[0][0] == contents
                left = {s: n - contents.get(s, 0) for s, n in left.items()}
        assert not any(left.values())


def test_capital_i_with_dot_and_long_words_without_spaces():
    """Random words with the letter whose lower case is two characters; long texts without spaces are not remembered."""
    path, rng = tokenizer_path(), random.Random(4)
    encoder, plain = WordEncoder(path), Tokenizer.from_file(path)
    words = ["".join(rng.choice("abİI.,!Éß9") for _ in range(rng.randint(1, 8))) for _ in range(3000)]
    for text in ["GÜNDEMİ.", *words, " ".join(words)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    before = encoder.size
    for _ in range(50):
        text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(3000))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert encoder.size == before == sum(len(k) + len(v) + ENTRY_BYTES for k, v in encoder.known.items())
