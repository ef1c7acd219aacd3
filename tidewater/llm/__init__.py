"""Operators that prepare documents for language-model training.

Each module holds one operator with a general interface and one thin query
over the stored tables.
"""

from tidewater.session import ship_package

ship_package()
