"""Join the membership and ticket streams to find tickets booked by new members."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, explode, floor, sequence, unix_date

from starmart.operators.frames import union_all
from starmart.sources.tables import stream_source
from starmart.storage.scratch import resolve_output_folder, scratch_space
from starmart.storage.versioned import VersionedTable
from starmart.streaming.runner import process_available_batches

_JOINS_SCHEMA = "passid bigint, joindate date"
_BOOKINGS_SCHEMA = "passid bigint, transactionid bigint, booking_date date"
_MATCHES_SCHEMA = (
    "passid bigint, joindate date, transactionid bigint, days_after_joining int"
)


def match_bookings_after_joining(
    signups: DataFrame, bookings: DataFrame, days: int
) -> DataFrame:
    """Match each booking to its passenger's membership join dates 0 to `days` days earlier.

    The range join uses bins of `days + 1` days, so each booking is compared with a bounded number
    of distinct join dates, however many its passenger has.
    """

    def date_bin(date_col: str, offset_days: int = 0) -> Column:
        return floor((unix_date(date_col) + offset_days) / (days + 1))

    candidate_bins = explode(sequence(date_bin("joindate"), date_bin("joindate", days)))
    elapsed_days = datediff("booking_date", "joindate")
    return (
        bookings.withColumn("block", date_bin("booking_date"))
        .join(signups.withColumn("block", candidate_bins), ["passid", "block"])
        .filter(elapsed_days.between(0, days))
        .select(
            "passid",
            "joindate",
            "transactionid",
            elapsed_days.alias("days_after_joining"),
        )
    )


class NewMemberBookings:
    """Stream-stream join state: the matches, plus each side's distinct rows to match late data."""

    def __init__(self, spark: SparkSession, folder: str, days: int):
        self._days = days
        self._joins = VersionedTable(
            spark, f"{folder}/joins", _JOINS_SCHEMA, "unix_date(joindate)"
        )
        self._bookings = VersionedTable(
            spark, f"{folder}/bookings", _BOOKINGS_SCHEMA, "unix_date(booking_date)"
        )
        self.matches = VersionedTable(spark, f"{folder}/matches", _MATCHES_SCHEMA)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch whose rows have either a `joindate` or a `booking_date`.

        Rows are deduplicated against stored state, so no match is emitted twice. Matches are
        committed first because they depend on the pre-batch state of both sides.
        """
        with scratch_space(batch_df.sparkSession) as scratch:
            batch_df = scratch.store(batch_df.dropna(subset="passid"), "batch")
            signups = scratch.store(
                self._joins.unseen(batch_df.dropna(subset="joindate")), "joins"
            )
            bookings = self._bookings.unseen(batch_df.dropna(subset="booking_date"))
            bookings = scratch.store(bookings, "bookings")
            self.matches.commit(batch_id, self._new_matches(signups, bookings))
            self._joins.commit(batch_id, signups)
            self._bookings.commit(batch_id, bookings)

    def _new_matches(self, signups: DataFrame, bookings: DataFrame) -> DataFrame:
        signup_day = unix_date("joindate")
        booking_day = unix_date("booking_date")
        days = self._days
        signup_partitions = self._joins.partitions_between(
            bookings, booking_day - days, booking_day
        )
        booking_partitions = self._bookings.partitions_between(
            signups, signup_day, signup_day + days
        )
        candidate_signups = self._joins.read(signup_partitions).unionByName(signups)
        return match_bookings_after_joining(candidate_signups, bookings, days).union(
            match_bookings_after_joining(
                signups, self._bookings.read(booking_partitions), days
            )
        )


def stream_new_member_bookings(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    files_per_batch: int | None = None,
    days: int = 30,
) -> DataFrame:
    """Maintain a table of tickets booked within `days` of joining, regardless of arrival order."""
    folder = f"{resolve_output_folder(spark, target_dir)}/streams/new_member_bookings"
    signups = stream_source(spark, source_dir, "membershipjoinrecords", files_per_batch)
    tickets = stream_source(spark, source_dir, "ticket_transactions", files_per_batch)
    booking_date = col("bookedat").cast("date").alias("booking_date")
    bookings = tickets.select("passid", "transactionid", booking_date)
    events = union_all([signups.select("passid", "joindate"), bookings])
    join_state = NewMemberBookings(spark, folder, days)
    process_available_batches(events, join_state.add, folder)
    return join_state.matches.read()
