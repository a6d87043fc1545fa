"""Text helpers: tokens and word characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every ASCII punctuation character: ! " # $ % & ' ( ) * + , - . / : ; < = > ? @ [ \ ] ^ _ ` { | } ~
ASCII_PUNCTUATION = r"[!-/:-@\[-`{-~]"
WHITESPACE_RUN = r"(?U)\s+"

# A term occurs only where no letter, digit or apostrophe touches it.
WORD_CHAR = r"[\p{L}\p{Nd}']"


def tokens(text: Column) -> Column:
    """Lower-cased tokens without ASCII punctuation, split on white space; '' gives [], null gives null."""
    cleaned = F.regexp_replace(F.lower(text), ASCII_PUNCTUATION, "")
    return F.when(text.isNotNull(), F.array_remove(F.split(cleaned, WHITESPACE_RUN), ""))
