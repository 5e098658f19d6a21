"""The two left joins of the client event job.

Clients join accounts on the client's account identifier; the result joins
transactions on the **account table's** key, so a client whose account row is
missing receives no transactions even when some name that account. Null keys
never match, repeated rows multiply, and every holder of a shared account
receives all of its transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.workspace import stored_keys

CLIENT_COLUMNS = ["client_id", "accountIdentifier", "personalDetails", "contactDetails", "addressDetails"]
ACCOUNT_COLUMNS = ["account_id", "districtID", "frequency", "parsedDate"]
TRANSACTION_COLUMNS = ["trans_id", "accountInformation", "transactionDetails", "transactionTime"]

_TX_KEY = "_tx_account_id"
# Pairs of client and account that every task may hold: about 100 bytes each.
MOST_BROADCAST = 1_000_000


def join_clients_accounts(clients: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left-join client sections to account sections.

    ``has_account`` is false exactly when no account row matched. The join is
    left to the planner: AQE turns it into a broadcast join at run time when
    the account side is measured to be small, and keeps a shuffled join
    otherwise.
    """
    joined = clients.join(
        accounts,
        clients["accountIdentifier"].getField("newValue") == accounts["account_id"],
        "left",
    )
    return joined.select(
        *CLIENT_COLUMNS,
        *ACCOUNT_COLUMNS,
        F.col("account_id").isNotNull().alias("has_account"),
    )


def account_holders(client_accounts: DataFrame) -> tuple[DataFrame, str]:
    """Who holds which account (``client_id``, ``account_id``), and how to join transactions with it.

    The pairs are few beside the transactions: stored and counted first, they
    are sent to every task, so that transactions need no shuffle to find their
    holders. Beyond ``MOST_BROADCAST`` pairs both sides are shuffled.
    """
    holders = stored_keys(client_accounts.select("client_id", "account_id").distinct())
    return holders, "broadcast" if holders.count() <= MOST_BROADCAST else "shuffle_hash"


def join_account_transactions(client_accounts: DataFrame, transactions: DataFrame, strategy: str = "shuffle_hash") -> DataFrame:
    """Add each matched account's transactions, one row per transaction.

    Semantically a left outer join, written as an inner join for the matches
    plus an anti join against the distinct transaction keys for the rest.
    The distinct keys aggregate map-side, so a key that holds a large share
    of the transactions costs one row per task there.

    The client-account rows join on a derived key. They are already shuffled
    by account from the join before; with the plain key this join would reuse
    that shuffle, and AQE can only split a skewed partition of a join that
    has a shuffle of its own. Each task holds its client-account rows in a hash
    table and streams the transactions past them, so these need no sort and
    the memory of a task does not grow with them. With the ``strategy``
    ``broadcast`` that table holds all of them and no transaction is shuffled.
    """
    tx = transactions.select(
        *TRANSACTION_COLUMNS,
        F.col("accountInformation").getField("newValue").getField("account_id").alias(_TX_KEY),
    )
    on = F.concat(F.col("account_id"), F.lit("")) == F.col(_TX_KEY)
    matched = client_accounts.hint(strategy).join(tx, on, "inner").select(
        *client_accounts.columns, *TRANSACTION_COLUMNS, F.lit(True).alias("has_transaction")
    )
    keys = tx.select(F.col(_TX_KEY)).where(F.col(_TX_KEY).isNotNull()).distinct()
    unmatched = client_accounts.join(keys, on, "left_anti").select(
        *client_accounts.columns,
        *[F.lit(None).cast(transactions.schema[c].dataType).alias(c) for c in TRANSACTION_COLUMNS],
        F.lit(False).alias("has_transaction"),
    )
    return matched.unionByName(unmatched)
