"""Pipeline stages that turn a table of documents into training data for language models.

Documents are rows with `doc_id bigint` and `text string`. Nothing else in the library depends on
this subpackage.
"""

import sys

from syntaxmill.session import register_modules_by_value

register_modules_by_value(sys.modules[__name__])
