-- The facts of the ping topic.
WITH valid AS {{valid_messages}}
SELECT * FROM {{facts}}
