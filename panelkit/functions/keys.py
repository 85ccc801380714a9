"""Composite keys and keyed pseudonyms.

A pseudonym is the HMAC-BLAKE2b-512 of a text message, as 128 lower-case hex characters. The key is
resolved once on the driver and travels to the executors inside the UDF's closure, so it never appears in
a printed plan. The UDF uses only the standard library and pandas, so executors need not import panelkit.
"""

from __future__ import annotations

import os

from pyspark.sql import Column
from pyspark.sql import functions as F

SECRET_CONF = "spark.panelkit.secret"
SECRET_FILE_CONF = "spark.panelkit.secretFile"
SECRET_ENV = "PANELKIT_SECRET"
SECRET_FILE_ENV = "PANELKIT_SECRET_FILE"

_sample_secret: str | None = None


def allow_sample_secret(secret: str) -> None:
    """Let jobs of this process run on sample data under a public key when no key of any kind is configured.

    Any configured key or key file takes precedence, also an empty one, which stays an error.
    """
    global _sample_secret
    _sample_secret = secret


def _first_line(path: str) -> str:
    with open(path, encoding="utf-8") as fh:
        return fh.readline().rstrip("\r\n")


def resolve_secret(secret: str | None = None, secret_file: str | None = None, spark=None) -> str:
    """Return the HMAC key: an explicit value, else the first line of a key file.

    Without arguments the key comes from the session settings ``spark.panelkit.secret`` /
    ``spark.panelkit.secretFile`` or the environment variables ``PANELKIT_SECRET`` /
    ``PANELKIT_SECRET_FILE``, in that order. An empty key is always an error.
    """
    if secret is None and secret_file is None:
        if spark is not None:
            secret = spark.conf.get(SECRET_CONF, None)
            secret_file = spark.conf.get(SECRET_FILE_CONF, None)
        if secret is None and secret_file is None:
            secret = os.environ.get(SECRET_ENV)
            secret_file = os.environ.get(SECRET_FILE_ENV)
        if secret is None and secret_file is None:
            secret = _sample_secret
    if secret is None and secret_file is not None:
        secret = _first_line(secret_file)
    if not secret:
        raise ValueError("an HMAC key is required: pass a non-empty secret or key file")
    return secret


def composite_key(*parts: Column | str, sep: str = "_", missing: str = "NA") -> Column:
    """Join key parts as text; integers print in plain digits and a null part is written ``NA``."""
    cols = [F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit(missing)) for p in parts]
    return F.concat_ws(sep, *cols)


def _hmac_udf(key: bytes):
    import hashlib
    import hmac

    import pandas as pd

    def digest(messages: pd.Series) -> pd.Series:
        base = hmac.new(key, digestmod=hashlib.blake2b)
        out = []
        for m in messages:
            if m is None:
                out.append(None)
            else:
                h = base.copy()
                h.update(m.encode("utf-8"))
                out.append(h.hexdigest())
        return pd.Series(out, dtype=object)

    digest.__annotations__ = {"messages": pd.Series, "return": pd.Series}
    return F.pandas_udf(digest, "string")


def pseudonym(message: Column | str, secret: str) -> Column:
    """HMAC-BLAKE2b-512 of a text column under ``secret``; null messages stay null."""
    if not secret:
        raise ValueError("an HMAC key is required: pass a non-empty secret or key file")
    udf = _hmac_udf(secret.encode("utf-8"))
    return udf(F.col(message) if isinstance(message, str) else message)
