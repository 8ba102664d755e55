"""socialpulse: Spark-native analytics over social-network activity.

From friendship, post and comment events (typed tables, raw text logs or a
message-bus dump) it removes reciprocal friendship events, counts new
friendships by the sender's local hour of day, ranks the most commented posts
and the most active users over hourly, daily and weekly event-time windows,
and publishes the results as time-series points and text reports. Every job
is a DataFrame plan, so the same logic serves batch history and streams.
"""

__version__ = "0.1.0"
