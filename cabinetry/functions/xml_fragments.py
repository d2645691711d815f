"""Extract elements from stored XML that may be a fragment or malformed.

Spark's ``xpath`` functions fail the whole job on one malformed value, re-parse the document for
every path, and drop missing attributes, which misaligns values from the same element.
`extract_xml_elements` parses each value once and leaves the rest to Column expressions.
"""

import re
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

XML_ELEMENTS_TYPE = pa.list_(
    pa.struct(
        [
            ("path", pa.string()),
            ("attributes", pa.map_(pa.string(), pa.string())),
            ("text", pa.string()),
            ("end_offset", pa.int32()),
        ]
    )
)

# To parse fragments, wrap everything after the optional XML declaration in a synthetic root.
XML_DECLARATION_PATTERN = re.compile(rb"(?:\xef\xbb\xbf)?(?:<\?xml\s[^>]*\?>)?")
ROOT_START, ROOT_END = b"<_>", b"</_>"


def extract_xml_elements(document: Column, *paths: str) -> Column:
    """Return the elements at any depth whose path ends in one of ``paths``, in document order.

    The result is null for a null or malformed document. Each element is a struct of:

    - ``path``: the requested path that matched, such as ``Connection/Server``
    - ``attributes``: a map of its attributes, with values unescaped
    - ``text``: its first direct text node that is not all whitespace, or null
    - ``end_offset``: the UTF-8 byte offset of its end tag in the document
    """
    steps_by_path = {path: path.split("/") for path in paths}
    target_tags = {steps[-1] for steps in steps_by_path.values()}

    def parse_document(content: bytes) -> list[dict] | None:
        parser = expat.ParserCreate("utf-8")
        elements = []
        tag_stack = []
        match_stack = []
        text_buffer = []

        def flush_text(*_):
            if text_buffer:
                element = match_stack[-1]
                text = "".join(text_buffer)
                if element and "text" not in element and not text.isspace():
                    element["text"] = text
                text_buffer.clear()

        def start_element(tag, attributes):
            flush_text()
            tag_stack.append(tag)
            element = None
            if tag in target_tags:
                for path, steps in steps_by_path.items():
                    if tag_stack[-len(steps) :] == steps:
                        element = {"path": path, "attributes": attributes}
                        elements.append(element)
                        break
            match_stack.append(element)

        def end_element(_):
            flush_text()
            tag_stack.pop()
            if element := match_stack.pop():
                element["end_offset"] = parser.CurrentByteIndex - len(ROOT_START)

        if paths:
            parser.StartElementHandler, parser.EndElementHandler = (
                start_element,
                end_element,
            )
            parser.CharacterDataHandler = text_buffer.append
            parser.CommentHandler = parser.ProcessingInstructionHandler = flush_text
        body_start = XML_DECLARATION_PATTERN.match(content).end()
        try:
            parser.Parse(
                content[:body_start] + ROOT_START + content[body_start:] + ROOT_END,
                True,
            )
        except expat.ExpatError:
            return None
        return elements

    @arrow_udf(from_arrow_type(XML_ELEMENTS_TYPE))
    def scan_xml(contents: pa.Array) -> pa.Array:
        return pa.array(
            [None if c is None else parse_document(c) for c in contents.to_pylist()],
            XML_ELEMENTS_TYPE,
        )

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters on its result.
    return scan_xml.asNondeterministic()(document.cast("binary"))
