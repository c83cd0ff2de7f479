"""Text and JSON helpers shared by the reference models."""

import json
import string

import regex

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def trim(text):
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text)


def ascii_lower(text):
    return text.translate(_ASCII_LOWER)


def parse_json(text, object_pairs_hook):
    """Parse exactly one JSON value, or raise ``ValueError``."""
    return json.loads(
        text or "", object_pairs_hook=object_pairs_hook, parse_constant=int
    )


def unique_keys(pairs):
    if len(dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return dict(pairs)


def parse_object_or_none(text):
    """Parse ``text`` as a JSON object. Return None if it is invalid, has duplicate keys or is not an object."""
    try:
        document = parse_json(text, unique_keys)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None
