"""Names, schemas and column comments for the output tables."""

from dataclasses import dataclass

from pyspark.sql.types import LongType, StringType, StructField, StructType

# The Universal Dependencies features that get a column in the morphology table, in column order.
FEATURES = (
    "Number",
    "Mood",
    "Person",
    "Tense",
    "VerbForm",
    "Case",
    "Gender",
    "PronType",
    "Degree",
    "Definite",
    "NumForm",
    "NumType",
    "Voice",
)


def _string_field(name: str, comment: str) -> StructField:
    return StructField(name, StringType(), metadata={"comment": comment})


def _long_field(name: str, comment: str) -> StructField:
    return StructField(name, LongType(), metadata={"comment": comment})


def _offset_fields(span_description: str, prefix: str = "") -> list[StructField]:
    return [
        _long_field(
            f"{prefix}start_char",
            f"Code points in the document before {span_description}",
        ),
        _long_field(
            f"{prefix}end_char",
            f"Code points in the document up to the end of {span_description}",
        ),
    ]


_IDENTIFIER = _string_field("identifier", "Id of the document in its source, as text")
_TEXT_HASH = _string_field(
    "text_sha256",
    "SHA-256 of the text in hexadecimal, which tells two texts of one identifier apart",
)
_WORD_POSITION_FIELDS = [
    _IDENTIFIER,
    _long_field("sentence_num", "Position of the sentence in its document, from 1"),
    _long_field("word_num", "Position of the word in its sentence, from 1"),
    _string_field(
        "word_id", "identifier, sentence_num and word_num joined by underscores"
    ),
]
_WORD_AND_LEMMA_FIELDS = [
    _string_field("word", "The word as written"),
    _string_field("lemma", "Dictionary form of the word"),
]

ENTITIES = StructType(
    [
        _IDENTIFIER,
        _string_field("text", "The mention as written"),
        _string_field("type", "Kind of entity, such as PERSON, ORG or DATE"),
        *_offset_fields("the mention"),
    ]
)

PART_OF_SPEECH = StructType(
    [
        *_WORD_POSITION_FIELDS,
        *_WORD_AND_LEMMA_FIELDS,
        _string_field("upos", "Word class in the Universal Dependencies tag set"),
        _string_field("xpos", "Word class in the tag set of the language"),
        *_offset_fields("the word"),
    ]
)

DETECTED_PART_OF_SPEECH = StructType(
    [
        _IDENTIFIER,
        _TEXT_HASH,
        _string_field("lang", "Language detected from the text; und if none fits"),
        *PART_OF_SPEECH[1:],
    ]
)

DEPPARSE = StructType(
    [
        *_WORD_POSITION_FIELDS,
        _string_field("word_text", "The dependent word as written"),
        _string_field("word_lemma", "Dictionary form of the dependent word"),
        *_offset_fields("the dependent word", "word_"),
        _string_field(
            "relation",
            "How the word depends on its head; ROOT for a root, which heads itself",
        ),
        _string_field(
            "head_num",
            "word_num of the head, as text; 0 if the head is not in this sentence",
        ),
        _string_field(
            "head_id", "identifier, sentence_num and head_num joined by underscores"
        ),
        _string_field("head_text", "The head as written"),
        _string_field("head_lemma", "Dictionary form of the head"),
        *_offset_fields("the head", "head_"),
    ]
)

MORPHOLOGY = StructType(
    [
        *_WORD_POSITION_FIELDS,
        *_WORD_AND_LEMMA_FIELDS,
        *(
            _string_field(
                f"features_{name}",
                f"Value of the feature {name}; null if the word has none",
            )
            for name in FEATURES
        ),
        *_offset_fields("the word"),
    ]
)

SENTIMENT = StructType(
    [
        _IDENTIFIER,
        _long_field("n_positive", "Words that score above zero after negation"),
        _long_field("n_negative", "Words that score below zero after negation"),
        _long_field("score", "Sum of the word scores"),
        _string_field("label", "positive, negative or neutral, by the sign of score"),
    ]
)

LEARNED_SENTIMENT = StructType(
    [
        _IDENTIFIER,
        _TEXT_HASH,
        _string_field(
            "label",
            "positive, negative or neutral, as the classifier judges the whole text",
        ),
    ]
)

ENTITIES_WITH_ORIGIN = StructType(
    [*ENTITIES, _string_field("origin", "The backend or load that the row came from")]
)

QUARANTINE = StructType(
    [
        _string_field("file_name", "File that held the input, if it came from one"),
        _IDENTIFIER,
        _string_field(
            "text", "The document's text, or the raw record if that could not be read"
        ),
        _string_field("reason", "Why the input was not used"),
    ]
)


@dataclass(frozen=True)
class Task:
    """An annotation task: its name in the settings, and the suffix and schema of its output table."""

    name: str
    suffix: str
    schema: StructType

    def table_name(self, source: str, backend: str) -> str:
        return f"{source}_{backend}_{self.suffix}"


TASKS = {
    task.name: task
    for task in (
        Task("ner", "named_entities", ENTITIES),
        Task("pos", "part_of_speech", PART_OF_SPEECH),
        Task("depparse", "depparse", DEPPARSE),
        Task("morphology", "morphology", MORPHOLOGY),
        Task("sentiment", "sentiment", SENTIMENT),
    )
}
