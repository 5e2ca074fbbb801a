"""Small versions of all input tables, populated with edge cases. All data is synthetic."""

import csv
import io
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.helpers import make_arrow_table, at
from wordmill.sources.tables import declared_schema, table_path

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

WORDS = (
    "the a plan plans said say support dogs barked quickly running good bad not never no Good NOT is old "
    "Dr dr Mr etc au aux im Au Ada Lovelace New York York City A B C Acme ACME 3M 007 1843 2100 0999 1,000,000 3.14 "
    '1,2,3 5x ٣ ½ ΟΔΟΣ İz straße e\N{COMBINING ACUTE ACCENT} 😀 𝒳yz 日本 $ € £ % . . . ! ? , " ” » ) ( - _ # \\ NA null'
).split()
SEPARATORS = (
    [" "] * 12
    + [""] * 7
    + [
        "  ",
        "\n",
        "\r\n",
        " \n ",
        "\t",
        "\N{NO-BREAK SPACE}",
        "\N{LINE SEPARATOR}",
        "\x85",
    ]
)
FEATS = [
    None,
    "",
    "_",
    "Number=Sing",
    "Number=Sing|Number=Plur",
    "Number=Sing|Number=",
    "Number[psor]=Plur|Tense=Past",
    "PronType=Int,Rel|Poss=Yes",
    "PronType=,Rel,Rel|Case",
    "Polarity=Neg",
    "XPolarity=Neg|Mood=a=b|=x",
    "Tense=Pres|Polarity=Neg|number=Sing",
]
TAGS = [
    "NOUN",
    "NOUN",
    "VERB",
    "VERB",
    "ADJ",
    "ADJ",
    "ADV",
    "PROPN",
    "DET",
    "PUNCT",
    "SPACE",
]
RELATIONS = [
    "nsubj",
    "nsubj",
    "obj",
    "obj",
    "nsubj:pass",
    "obl:agent",
    "conj",
    "conj",
    "root",
    "ROOT",
    "det",
]
ENTITY_TYPES = ["PERSON", "PERSON", "ORG", "GPE", "DATE"]
NAMES = ["Ada", "ADA", "ada", "Acme", "York", "😀", "good", "bad", "odd", "fine"]
NAMES += ['"', ",", " ", "\n", "a\r\nb", "NA", "\\", ""]

LEXICON = [
    (1, "en", "the", "the", "DET", "DT", "Definite=Def|PronType=Art", 9),
    (2, "en", "a", "a", "DET", "DT", "Definite=Ind", 9),
    (4, "en", "plan", "plan", "VERB", "VB", "VerbForm=Inf", 5),
    (3, "en", "plan", "plan", "NOUN", "NN", "Number=Sing", 5),
    (5, "en", "said", "say", "VERB", "VBD", "Tense=Past|Tense=", 2),
    (-(2**63), "en", "said", "said", "ADJ", None, None, 1),
    (7, "en", "is", "be", "AUX", "VBZ", "PronType=Int,Rel", 7),
    (8, "en", "not", "not", "PART", "RB", "Polarity=Neg", 7),
    (9, "en", "good", "good", "ADJ", "JJ", "Degree=Pos", 7),
    (10, "en", "%", "percent", "NOUN", "NN", None, 1),
    (11, "fr", "à", "à", "ADP", None, None, 1),
    (12, "de", "dem", "der", "DET", "ART", "Case=Dat", 1),
]
SUFFIX_RULES = [
    ("en", "s", 4, "", "NOUN", "NNS", "Number=Plur"),
    ("en", "gs", 9, "g", "VERB", "VBZ", None),
    ("en", "ed", 4, "", "VERB", "VBD", "Tense=Past"),
    ("en", "ing", 5, "", "VERB", "VBG", "VerbForm=Part"),
    ("en", "nning", 7, "n", "VERB", "VBG", "VerbForm=Part"),
    ("en", "ly", 4, "ly", "ADV", "RB", None),
    ("en", "old", 3, "elder", "ADJ", "JJ", None),
    ("de", "e", 3, "en", "VERB", None, None),
]
CUE_WORDS = [
    *[("en", "dr", "abbreviation", None)] * 2,
    ("en", "mr", "abbreviation", None),
    ("en", "no", "abbreviation", None),
    ("fr", "etc", "abbreviation", None),
    *[("en", "not", "negator", None)] * 2,
    ("en", "never", "negator", None),
    ("en", "no", "negator", None),
    *[("fr", "au", "contraction", ["à", "le"])] * 2,
    ("fr", "aux", "contraction", ["à", "Les", "x"]),
    ("de", "im", "contraction", ["in", "dem"]),
]
GAZETTEER = [
    *[(1, "Ada Lovelace", "PERSON", 1)] * 2,
    (1, "Ada", "PERSON", 1),
    (2, "Ada", "ORG", 1),
    (9, "ada", "GPE", 5),
    (2, "Acme", "ORG", INT_MIN),
    (3, "New York", "GPE", 2),
    (4, "York", "GPE", 1),
    (1, "York", "PERSON", 3),
    (5, "York City", "ORG", 9),
    (6, "A B", "ORG", 1),
    (6, "B C", "ORG", 1),
    (6, "A A", "ORG", 1),
    (7, "1843", "PRODUCT", 0),
    (7, "3M", "ORG", 1),
    (7, "007.%!", "PERSON", 1),
    (8, "Dr. Ada", "PERSON", 1),
    (8, "!\nAda", "PERSON", 1),
    (8, " Acme", "GPE", 1),
    (8, "Acme ", "GPE", 1),
    (8, "", "GPE", 1),
]
POLARITY = [
    *[("en", "good", 2)] * 2,
    ("en", "bad", -3),
    ("en", "no", -1),
    ("en", "old", 0),
    ("fr", "plan", 3),
]

HANDWRITTEN_TEXTS = [
    "",
    " \n ",
    "😀 ok",
    "Dr. Ada Lovelace left New York City in 1843. Not a good plan!",
    'He said "no." Then (dr.) left?!») Fine. ) Next',
    "A A A A A B C $5% 5%$ $ 5 007.% €1,000.50. 12.",
    *(
        "plan " * count + "Dr." + '")' * n_closers + " Not good"
        for count in range(13, 18)
        for n_closers in (0, 9)
    ),
    "!" * 40 + " said " + "-" * 40,
    "not not never a good no bad . not a b c good",
    "A " * 150,
]


def write_tables(output_dir: Path, seed: int = 1) -> str:
    chance = random.Random(seed)
    docs = [_generate_parsed_doc(chance, doc_id) for doc_id in range(-2, 60)]
    tables = {
        "lexicon": LEXICON,
        "suffix_rules": SUFFIX_RULES,
        "cue_words": CUE_WORDS,
        "gazetteer": GAZETTEER,
        "polarity": POLARITY,
        "posts": _generate_posts(chance),
        "documents": [
            (
                doc_id,
                _randomly_null(chance, text(chance)),
                chance.choice(["en", "fr", "fr", "de", "FR", "und", None]),
            )
            for doc_id in range(60)
        ],
        "conversations": [
            (chance.randrange(8), _randomly_null(chance, text(chance)))
            for _ in range(30)
        ]
        * 2,
        "comment_files": [
            (f"c {n}+é%.csv", at(n // 2), _generate_comment_csv(chance, n))
            for n in range(14)
        ],
        "staged_files": [
            (f"s{n}.csv", _generate_staged_csv(chance, n)) for n in range(20)
        ],
        "parsed_docs": [*docs[:-4], _make_doc_with_contraction(60)],
        "parsed_tokens": _shuffle_rows(
            chance,
            [token for doc in docs[4:] for token in _generate_tokens(chance, doc)],
        ),
        "treebank": [
            _generate_treebank_sentence(chance, index) for index in range(120)
        ],
        "rated_posts": [_generate_rated_post(chance, post_id) for post_id in range(90)],
    }
    for table_name, rows in tables.items():
        write_table(output_dir, table_name, rows)
    return str(output_dir)


def write_table(output_dir: Path, table_name: str, rows: list) -> None:
    pq.write_table(
        make_arrow_table(rows, declared_schema(table_name)),
        table_path(str(output_dir), table_name),
    )


def text(chance: random.Random) -> str:
    return "".join(
        chance.choice(SEPARATORS) + chance.choice(WORDS)
        for _ in range(chance.choice([1, 4, 12, 40, 90]))
    )


def _randomly_null(chance: random.Random, value: object) -> object:
    return None if chance.random() < 0.08 else value


def _shuffle_rows(chance: random.Random, rows: list) -> list:
    return chance.sample(rows, len(rows))


def _generate_posts(chance: random.Random) -> list[tuple]:
    def make_post(post_id: int | None, message: str | None) -> tuple:
        author_id = _randomly_null(chance, chance.randrange(5))
        posted_at = _randomly_null(chance, at(chance.randrange(90), 23))
        lang = chance.choice(["en", "EN", "fr", "de", "xx", None])
        return (
            post_id,
            author_id,
            posted_at,
            at(chance.choice([1, 30, 59, 60, 80])),
            lang,
            None,
            _randomly_null(chance, 3),
            message,
        )

    rows = [
        make_post(1000 + index, message)
        for index, message in enumerate(HANDWRITTEN_TEXTS)
    ]
    rows += [
        make_post(
            _randomly_null(chance, chance.randrange(-5, 120)),
            _randomly_null(chance, text(chance)),
        )
        for _ in range(220)
    ]
    rows += [
        make_post(original[0], original[-1]) for original in chance.sample(rows, 60)
    ] + chance.sample(rows, 20)
    return [*rows, make_post(7, "x" * 1_000_001), make_post(None, None)]


def _serialize_csv(
    chance: random.Random, records: list[list[str]], blank_lines: bool
) -> str:
    buffer = io.StringIO()
    for record in records:
        quoting = csv.QUOTE_ALL if chance.random() < 0.3 else csv.QUOTE_MINIMAL
        csv.writer(
            buffer, quoting=quoting, lineterminator=chance.choice(["\n", "\r\n"])
        ).writerow(record)
        buffer.write(chance.choice(["", "", "", "\n", "\r\n"]) if blank_lines else "")
    content = buffer.getvalue()
    return chance.choice(["", "\N{BYTE ORDER MARK}"]) + (
        content if chance.random() < 0.7 else content.rstrip("\r\n")
    )


def _generate_comment_csv(chance: random.Random, file_index: int) -> str:
    valid_headers = [
        ["comment_id", "comment_text"],
        ["likes", "comment_text", "a,\nb", "comment_id"],
    ]
    header = (
        ["comment_id", "caption"] if file_index == 5 else valid_headers[file_index % 2]
    )
    records = [header]
    for _ in range(0 if file_index == 3 else 14):
        values = {
            "comment_id": chance.choice(["007", "7", "a_1", "", " 7", "NA"]),
            "comment_text": chance.choice(
                [text(chance), text(chance), "", "NA", '"', "Ada\r\n\r\nsaid", " x "]
            ),
        }
        record = [values.get(name, "") for name in header]
        records.append(chance.choice([record] * 8 + [record[:-1], [*record, ""]]))
    return _serialize_csv(chance, records, blank_lines=True)


def _generate_staged_csv(chance: random.Random, file_index: int) -> str:
    offsets = ["0", "+5", "-7", "007", "", str(2**63 - 1), str(-(2**63))]
    identifiers = chance.choices(["007", "NA", " "], k=6)
    records = [
        [identifier, chance.choice(NAMES), "ORG", *chance.choices(offsets, k=2)]
        for identifier in identifiers
    ]
    bad_records = [
        ["1", "x", "ORG", offset, "2"]
        for offset in (" 1", "1.0", "1e3", "٣", str(2**63), "1\n", "-")
    ]
    bad_records += [
        ["", "x", "ORG", "1", "2"],
        ["1", "x", "ORG", "1"],
        ["1", "x", "ORG", "1", "2", ""],
    ]
    header = chance.choice(
        [["identifier", "text", "type", "start_char", "end_char"], ["0", "odd\nheader"]]
    )
    return _serialize_csv(
        chance,
        [
            header,
            *_shuffle_rows(chance, records + bad_records[file_index : file_index + 1]),
        ],
        blank_lines=False,
    )


def _generate_heads(chance: random.Random, n_words: int) -> list[int]:
    """Generate head indices for a random dependency tree, often a linear chain and sometimes with a corrupted head."""
    order = _shuffle_rows(chance, list(range(1, n_words + 1)))
    is_chain = chance.random() < 0.3
    heads = {
        word: order[i - 1 if is_chain else chance.randrange(min(i, 3))]
        for i, word in enumerate(order)
        if i
    }
    corrupted_heads = {
        chance.choice(order): chance.choice(
            [0, -1, n_words + 1, INT_MAX, INT_MIN, *order]
        )
    }
    return [
        (heads | corrupted_heads if n_words % 3 == 0 else heads).get(word, 0)
        for word in range(1, n_words + 1)
    ]


def _generate_parsed_doc(chance: random.Random, doc_id: int) -> dict:
    body, sentences = "", []
    sentence_lengths = chance.choices(
        [1, 2, 3, 5, 6, 8, 9, 13, 34], k=70 if doc_id == 10 else chance.randrange(5)
    )
    for n_words in [149, 150] if doc_id == 11 else sentence_lengths:
        words = []
        for head in _generate_heads(chance, n_words):
            form = chance.choice(NAMES)
            body += chance.choice([" ", " ", ""])
            start, end = len(body), len(body) + len(form)
            body += form
            invalid_offsets = [
                (None, None),
                (start, None),
                (start + 1, end + 1),
                (-1, end),
                (end, start),
                (0, 3),
                (start, 9999),
            ]
            offsets = chance.choice([(start, end)] * 40 + invalid_offsets)
            tags = (
                chance.choice(TAGS),
                _randomly_null(chance, "X"),
                chance.choice(FEATS),
            )
            words.append(
                (
                    form,
                    _randomly_null(chance, form),
                    *tags,
                    head,
                    chance.choice(RELATIONS),
                    *offsets,
                )
            )
        sentences.append(words)
    starts = {
        word[-2]
        for words in sentences
        for word in words
        if word[-2] is not None and word[-2] >= 0
    }
    starts = chance.sample(
        sorted(starts | {1, len(body), len(body) + 50}), len(starts) // 2
    )
    span_lengths = [1, 3, 3, 3, 4, 4, 9, 30]
    posted_at = at(chance.randrange(45), chance.randrange(24))
    delay = at(chance.choice([0, 1, 7, 7, 20]), chance.choice([0, 0, 1])) - at(0)
    return {
        "doc_id": doc_id,
        "account_id": _randomly_null(chance, chance.randrange(6)),
        "lang": chance.choice(["en", "en", "fr"]),
        "posted_at": _randomly_null(chance, posted_at),
        "parsed_at": posted_at + delay,
        "body": body,
        "sentences": sentences,
        "entities": [
            (chance.choice(ENTITY_TYPES), start, start + chance.choice(span_lengths))
            for start in starts
        ],
    }


def _make_doc_with_contraction(doc_id: int) -> dict:
    parts = [
        (form, form, "DET", None, None, 3, "det", None, None) for form in ("À", "le")
    ]
    words = [*parts, ("plan", "plan", "NOUN", None, None, 0, "root", 3, 7)]
    return {
        "doc_id": doc_id,
        "lang": "fr",
        "parsed_at": at(0),
        "body": "Au plan",
        "sentences": [words],
        "entities": [],
    }


def _generate_tokens(chance: random.Random, doc: dict) -> list[tuple]:
    tokens, sentence_start = [], 0
    for words in doc["sentences"]:
        for index, (
            form,
            lemma,
            upos,
            xpos,
            feats,
            head,
            deprel,
            start,
            _,
        ) in enumerate(words, sentence_start):
            head_index = sentence_start + head - 1 if 0 < head <= len(words) else index
            head_index = chance.choice(
                [head_index] * 25 + [index - 9, index + 40, 0, INT_MAX, INT_MIN]
            )
            is_sentence_start = chance.choice([index == sentence_start] * 9 + [None])
            entity = (
                chance.choice("BIIIO"),
                chance.choice(["PERSON"] * 5 + ["ORG", None]),
            )
            word = (
                form,
                start or 0,
                lemma,
                chance.choice([upos, upos, "X"]),
                xpos,
                feats,
                head_index,
                deprel,
            )
            n_copies = chance.choice([1] * 25 + [0, 2])
            tokens += [
                (
                    doc["doc_id"],
                    index,
                    doc["account_id"],
                    is_sentence_start,
                    *word,
                    *entity,
                )
            ] * n_copies
        sentence_start += len(words)
    return tokens


def _generate_rated_post(chance: random.Random, post_id: int) -> tuple:
    message = chance.choice([None, "", "good", "not good", text(chance), text(chance)])
    rating = chance.choice([None, "positive", "negative", "neutral"])
    return (
        post_id,
        chance.choice(["en", "xx"]),
        chance.choice(["train", "test"]),
        message,
        rating,
    )


def _generate_treebank_sentence(chance: random.Random, index: int) -> tuple:
    words = []
    for position in range(chance.randint(1, 12)):
        form = chance.choice(WORDS)
        tags = (
            chance.choice(TAGS),
            chance.choice(["X", None]),
            chance.choice(FEATS[:4]),
        )
        words.append(
            (
                form,
                True,
                _randomly_null(chance, form),
                *tags,
                position,
                "dep" if position else "root",
                "O",
            )
        )
    return (
        index * 7,
        index // 9,
        chance.choice(["en", "de"]),
        chance.choice(["train"] * 3 + ["test"]),
        words,
    )
