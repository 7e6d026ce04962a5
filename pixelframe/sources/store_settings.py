"""Translate a session's Hadoop S3A settings to Arrow client options, so that Spark and Arrow use the same store."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Maps Hadoop S3A settings to the equivalent arguments of Arrow's S3FileSystem.
_HADOOP_TO_ARROW_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}


def s3_options(bucket: str) -> dict[str, object]:
    """Return S3FileSystem arguments for a bucket. Options not set in the session fall back to the client's environment.

    As in Hadoop, per-bucket settings override global ones. Only the anonymous and assumed-role credential providers
    are translated; the others are Java classes that Arrow cannot use.
    """
    spark = SparkSession.getActiveSession()
    if spark is None:
        return {}
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

    def get_setting(key: str) -> str:
        return (
            hadoop_conf.getTrimmed(f"fs.s3a.bucket.{bucket}.{key}")
            or hadoop_conf.getTrimmed(f"fs.s3a.{key}")
            or ""
        )

    options = {
        option: value
        for key, option in _HADOOP_TO_ARROW_OPTIONS.items()
        if (value := get_setting(key))
    }
    if get_setting("connection.ssl.enabled").lower() == "false":
        options["scheme"] = "http"
    if "endpoint_override" in options:
        options["force_virtual_addressing"] = (
            get_setting("path.style.access").lower() != "true"
        )
        if "://" in options["endpoint_override"]:
            options["scheme"], options["endpoint_override"] = options[
                "endpoint_override"
            ].split("://", 1)
    if "access_key" not in options:
        provider = get_setting("aws.credentials.provider")
        if provider.endswith("AnonymousAWSCredentialsProvider") and "," not in provider:
            options["anonymous"] = True
        elif provider.endswith("AssumedRoleCredentialProvider"):
            options["role_arn"] = get_setting("assumed.role.arn")
    return options
