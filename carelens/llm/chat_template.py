"""Chat template markers, typed content parts, and the visitor that flattens parts into fragments."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import DoubleType, IntegerType, StringType

ATTACHMENT_TYPES = ("image", "audio", "document")

# Content part schema. Each type uses a subset: width and height for images, seconds for audio, pages for documents.
PART_FIELDS = {
    "type": StringType(),
    "text": StringType(),
    "uri": StringType(),
    "width": IntegerType(),
    "height": IntegerType(),
    "seconds": DoubleType(),
    "pages": IntegerType(),
}

# File extension patterns used to detect attachment URLs in plain text.
EXTENSIONS = {
    "image": "png|jpe?g|gif|webp",
    "audio": "mp3|wav|flac|ogg",
    "document": "pdf|docx?|odt",
}


def literally(text: str) -> str:
    """Escape `text` so that it matches literally in both Java and Python regexes."""
    return "".join(char if char.isalnum() else f"\\{char}" for char in text)


@dataclass(frozen=True)
class ChatTemplate:
    """Markers for rendering a turn as `turn_start`, role, `role_end`, content, `turn_end`.

    Attachments are rendered as placeholders. The markers, placeholders and `reserved` strings are control strings.
    A control string inside a text or role is escaped by inserting a backslash after its first character. One that
    already has backslashes in that position gets another. All other text is unchanged.
    """

    turn_start: str = "<|turn|>"
    role_end: str = "<|content|>"
    turn_end: str = "</s>"
    image: str = "<|image|>"
    audio: str = "<|audio|>"
    document: str = "<|document|>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if (
                len(control) < 2
                or set(control) & set("\\\n")
                or set(control[1:]) & first_chars
            ):
                raise ValueError(
                    f"{control!r} could be spelt by a text together with its surroundings."
                )
            if sum(other.startswith(control) for other in self.controls) > 1:
                raise ValueError(f"{control!r} is the start of another control string.")

    @property
    def placeholders(self) -> tuple[str, ...]:
        return self.image, self.audio, self.document

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.turn_start,
            self.role_end,
            self.turn_end,
            *self.placeholders,
            *self.reserved,
        )

    def opener_pattern(self, quantifier: str) -> str:
        """Build a regex that captures the first character of a control string.

        `quantifier` (`*` or `+`) sets how many backslashes must follow that character.
        """
        patterns = [
            rf"{literally(control[0])}(?=\\{quantifier}+{literally(control[1:])})"
            for control in self.controls
        ]
        return f"({'|'.join(patterns)})"

    def escape(self, text: Column) -> Column:
        may_need_escape = greatest(
            lit(False), *[text.contains(char) for char in {c[0] for c in self.controls}]
        )
        return when(
            may_need_escape, regexp_replace(text, self.opener_pattern("*"), r"$1\\")
        ).otherwise(text)


@dataclass(frozen=True)
class TokenExpansion:
    """Number of tokens a model's encoders expand each placeholder to. An unknown size counts as one unit."""

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 1024


def part(**fields: Column) -> Column:
    """Build a content part struct from the given fields, defaulting the rest to null."""
    return struct(
        *[
            fields.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        ]
    )


def split_into_parts(text: Column) -> Column:
    """Split plain text into content parts, converting image, audio and document URLs to attachments."""
    url_pattern = rf"(?i)https?://[^\s\"'<>]{{1,2048}}\.(?:{'|'.join(EXTENSIONS.values())})(?![\w/?#]|\.\w)"

    def build_attachment(uri: Column) -> Column:
        type_cases = [
            when(uri.rlike(rf"(?i)\.(?:{extensions})\z"), kind)
            for kind, extensions in EXTENSIONS.items()
        ]
        return when(uri.isNotNull(), part(type=coalesce(*type_cases), uri=uri))

    pairs = zip_with(
        split(text, url_pattern),
        regexp_extract_all(text, lit(url_pattern), 0),
        lambda segment, uri: array(
            when(segment != "", part(type=lit("text"), text=segment)),
            build_attachment(uri),
        ),
    )
    text_only = array(part(type=lit("text"), text=text))
    return when(text.contains("://"), array_compact(flatten(pairs))).otherwise(
        text_only
    )


class PartVisitor(ABC):
    """Combines one method per part type into a single Column expression, so dispatch runs natively in Spark.

    A part with an unknown or null type is treated as a document if it has a `uri`, and as text otherwise.
    """

    def visit(self, part: Column) -> Column:
        part_type = part["type"]
        return (
            when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(
                (part_type == "document") | part["uri"].isNotNull(),
                self.visit_document(part),
            )
            .otherwise(self.visit_text(part))
        )

    @abstractmethod
    def visit_text(self, part: Column) -> Column: ...

    @abstractmethod
    def visit_image(self, part: Column) -> Column: ...

    @abstractmethod
    def visit_audio(self, part: Column) -> Column: ...

    @abstractmethod
    def visit_document(self, part: Column) -> Column: ...


def fragment(
    kind: str,
    text: Column | str,
    tokens: Column | int | None = None,
    uri: Column | None = None,
) -> Column:
    """Build a struct for one fragment of formatted text. `tokens` is null when counting requires a tokenizer."""
    fields = {
        "kind": lit(kind),
        "text": lit(text),
        "tokens": lit(tokens).cast("bigint"),
    }
    return struct(
        *[value.alias(name) for name, value in fields.items()],
        lit(uri).cast("string").alias("uri"),
    )


@dataclass(frozen=True)
class Flattener(PartVisitor):
    """Converts a part to a fragment: escaped text, or an attachment's placeholder, URI and expanded token count."""

    template: ChatTemplate
    expansion: TokenExpansion

    def visit_text(self, part: Column) -> Column:
        return fragment("text", self.template.escape(coalesce(part["text"], lit(""))))

    def visit_image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            _ceil_units(part[dim] / self.expansion.tile_pixels)
            for dim in ("width", "height")
        )
        return fragment(
            "image",
            self.template.image,
            tiles_x * tiles_y * self.expansion.tokens_per_tile,
            part["uri"],
        )

    def visit_audio(self, part: Column) -> Column:
        tokens = _ceil_units(part["seconds"]) * self.expansion.tokens_per_second
        return fragment("audio", self.template.audio, tokens, part["uri"])

    def visit_document(self, part: Column) -> Column:
        tokens = _ceil_units(part["pages"]) * self.expansion.tokens_per_page
        return fragment("document", self.template.document, tokens, part["uri"])


def _ceil_units(amount: Column) -> Column:
    """Round up to whole units, defaulting to 1 for null or out-of-range values."""
    return when((amount > 0) & (amount < 2**31), ceil(amount)).otherwise(1)
