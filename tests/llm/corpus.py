"""Helpers for building small synthetic corpora."""

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import make_df

# Column names that the operators use themselves, plus one that requires quoting.
CLASHING_NAMES = """
    score block shard trains digest leader listed leaked count content spans kind length start offset rank
    ids lang_pred held_out item_id n_tokens log_words column_0 _place _block odd.name
""".split()

SYLLABLES = {
    "north": "th er on an wh ing ly ed sh ou",
    "south": "ci ón ña ue ll rr os ado ez ja",
    "east": "ст во ра ни ко ла же ду ми бы",
}


def prose(seed, num_words, lang="north"):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(text, seed, num_replacements):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"other{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n\x0b\x0c\r "),
    (904, "!?"),
    (905, "İß  😀  é 中文。\x00\x01 <|endoftext|> it's"),
    (906, prose(906, 60_000)),
    (907, "x" * 3000),
    (908, prose(908, 30)),
    (908, prose(908, 30)),
    (909, prose(1, 20)),
    (909, prose(2, 25)),
    (None, prose(910, 30)),
    (-(2**63), "lowest id"),
]


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Build a three-partition DataFrame with extra columns to expose column name collisions."""
    extra_columns = [
        F.lit("extra").alias(name)
        for name in CLASHING_NAMES
        if f"{name} " not in schema
    ]
    return make_df(spark, schema, rows).repartition(3).select("*", *extra_columns)


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def get_tokenizer_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(tokenizer_file, texts, eos_id):
    encodings = Tokenizer.from_file(get_tokenizer_path(tokenizer_file)).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]
