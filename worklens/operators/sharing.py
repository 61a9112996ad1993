"""Work items for outsiders: people, customers and documents become tokens."""

import hmac

import pyarrow as pa
from pyspark.sql import DataFrame

from worklens.functions import normalize_text

#: Columns whose values tell who or which document is meant.
IDENTIFYING = ("sold_to_party", "ship_to_party", "customer_name", "agent", "ticket", "idoc_sd_document", "id", "command_order_no")


def shareable(work_items: DataFrame, secret: bytes, columns=IDENTIFYING) -> DataFrame:
    """``work_items`` with a token for every non-null value of ``columns`` and normalised text.

    A token is the value's HMAC-SHA256 under ``secret``: equal values have equal tokens, in
    every column and every run, so counts and joins still work.  Nobody without the secret can
    compute the token of a guessed value.  Tokens are made in Python because a secret in
    a Spark expression would show in query plans and event logs.
    """
    if len(secret) < 16:
        raise ValueError("the secret must have at least 16 bytes, or it could be guessed")
    names = work_items.columns
    places = [names.index(c) for c in columns]

    def replace(batches):
        for batch in batches:
            arrays = list(batch.columns)
            for k in places:
                values = arrays[k].dictionary_encode()  # each value of a batch is hashed once
                tokens = [hmac.digest(secret, value.encode(), "sha256").hex() for value in values.dictionary.to_pylist()]
                arrays[k] = pa.array(tokens, pa.string()).take(values.indices)
            yield pa.RecordBatch.from_arrays(arrays, names)

    plain = work_items.withColumn("work_item_text", normalize_text("work_item_text"))
    return plain.mapInArrow(replace, plain.schema)
