"""Text operators for preparing language-model training data from documents and web pages.

Task functions of this package are pickled by value, so executors need no installed copy.
"""

import sys
