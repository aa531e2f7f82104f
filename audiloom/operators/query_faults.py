"""Distinguish query errors from platform (storage or cluster) failures.

Classification uses error conditions and exception classes only. Messages are unreliable as they may contain input data.
"""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Spark error conditions, exception classes and originating packages that indicate a platform failure.
PLATFORM_ERROR_CONDITIONS = (
    "FAILED_READ_FILE",
    "CANNOT_READ_FILE",
    "SPARK_JOB_CANCELLED",
    "UNABLE_TO_ACQUIRE_MEMORY",
)
PLATFORM_EXCEPTION_CLASSES = {
    "java.io.IOException",
    "java.lang.InterruptedException",
    "java.lang.LinkageError",
    "java.lang.OutOfMemoryError",
    "java.sql.SQLException",
    "java.util.concurrent.TimeoutException",
    "org.apache.spark.TaskKilledException",
    "org.apache.spark.shuffle.FetchFailedException",
}
PLATFORM_PACKAGES = (
    "org.apache.hadoop.",
    "org.apache.spark.SparkContext",
    "org.apache.spark.storage.",
)

# SQLSTATE classes treated as query errors regardless of the underlying cause: unsupported feature,
# cardinality violation, data exception, constraint violation, syntax or naming, exceeded limit, and raised error.
QUERY_SQLSTATE_CLASSES = ("0A", "21", "22", "23", "42", "54", "P0")
# Generic wrapper exceptions that only indicate that a job or task failed.
WRAPPER_EXCEPTIONS = {
    "org.apache.spark.SparkException",
    "java.util.concurrent.ExecutionException",
}


def describe_query_error(error: PySparkException | Py4JJavaError) -> str | None:
    """Return a one-line description of a query error, or None for a platform failure.

    A job aborted without a cause, e.g. after repeated executor loss, is treated as a platform failure.
    """
    throwable = (
        error.java_exception
        if isinstance(error, Py4JJavaError)
        else getattr(error, "_origin", None)
    )
    if throwable is None:
        return _first_line(str(error))
    reason = None
    for cause in _iter_causes(throwable):
        classes = list(_iter_class_hierarchy(cause))
        is_spark_error = "getCondition" in dir(cause)
        if is_spark_error and (cause.getCondition() or "").startswith(
            PLATFORM_ERROR_CONDITIONS
        ):
            return None
        if is_spark_error and (cause.getSqlState() or "").startswith(
            QUERY_SQLSTATE_CLASSES
        ):
            return _first_line(cause.getMessage())
        if PLATFORM_EXCEPTION_CLASSES.intersection(classes) or _get_throwing_class(
            cause
        ).startswith(PLATFORM_PACKAGES):
            return None
        if classes[0] not in WRAPPER_EXCEPTIONS:
            reason = _first_line(cause.toString())
    return reason


def _iter_causes(throwable: JavaObject | None) -> Iterator[JavaObject]:
    while throwable is not None:
        yield throwable
        throwable = throwable.getCause()


def _iter_class_hierarchy(throwable: JavaObject) -> Iterator[str]:
    java_class = throwable.getClass()
    while java_class is not None:
        yield java_class.getName()
        java_class = java_class.getSuperclass()


def _get_throwing_class(throwable: JavaObject) -> str:
    frames = throwable.getStackTrace()
    return frames[0].getClassName() if len(frames) else ""


def _first_line(message: str) -> str:
    return message.strip().partition("\n")[0]
