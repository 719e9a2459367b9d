"""Declared schemas of the stored tables and request feeds.

Feeds are read with these schemas instead of inferring them, so a missing or
retyped column fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

FAVORITE_ITEM = T.StructType([
    T.StructField("movie_name", T.StringType()),
    T.StructField("api_id", T.StringType()),
])

NESTED_FAVORITE = T.StructType([
    T.StructField("favorite_id", T.LongType()),
    T.StructField("movie_name", T.StringType()),
    T.StructField("api_id", T.StringType()),
])

APP_USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("fail_time", T.IntegerType()),
    T.StructField("email", T.StringType()),
    T.StructField("role", T.IntegerType()),
])

FAVORITE_LIST = T.StructType([
    T.StructField("favorite_id", T.LongType()),
    T.StructField("movie_name", T.StringType()),
    T.StructField("api_id", T.StringType()),
])

USER_FAVORITE = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("favorite_id", T.LongType()),
])

MOVIE_LIKES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("likes", T.LongType()),
])

LOGIN_ATTEMPTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

ADMIN_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("requester_role", T.StringType()),
    T.StructField("route", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

FAVORITE_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("movie_name", T.StringType()),
    T.StructField("api_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

SIGNUP_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("fail_time", T.IntegerType()),
    T.StructField("email", T.StringType()),
    T.StructField("role", T.IntegerType()),
    T.StructField("favorites", T.ArrayType(FAVORITE_ITEM)),
    T.StructField("received_at", T.TimestampType()),
])

EXPORT_RECORDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("headers", T.ArrayType(T.StringType())),
    T.StructField("received_at", T.TimestampType()),
])

REQUEST_BODIES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("route", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

LOGIN_SOURCES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("address", T.StringType()),
    T.StructField("device", T.StringType()),
])

TABLES: dict[str, T.StructType] = {
    "app_users": APP_USERS,
    "favorite_list": FAVORITE_LIST,
    "user_favorite": USER_FAVORITE,
    "movie_likes": MOVIE_LIKES,
    "login_attempts": LOGIN_ATTEMPTS,
    "login_sources": LOGIN_SOURCES,
    "admin_requests": ADMIN_REQUESTS,
    "favorite_requests": FAVORITE_REQUESTS,
    "signup_requests": SIGNUP_REQUESTS,
    "export_records": EXPORT_RECORDS,
    "request_bodies": REQUEST_BODIES,
}

FEEDS = ("login_attempts", "admin_requests", "favorite_requests",
         "signup_requests", "export_records", "request_bodies")
