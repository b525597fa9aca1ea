"""Extract the main text of web pages by diffing each page against its nearest neighbours in URL order."""

from cardhouse.llm.html_extraction.differencing import Witnesses
from cardhouse.llm.html_extraction.pages import extract_main_text

__all__ = ["Witnesses", "extract_main_text"]
