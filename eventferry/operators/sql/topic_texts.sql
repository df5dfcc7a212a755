-- Messages with their value as text. The patterns are UTF-8's sequences, written in hex digits.
SELECT *, try(decode(msg_value)) IS NOT NULL AS is_utf8,
    coalesce(try(decode(msg_value)), decode(unhex(array_to_string(list_transform(
        regexp_extract_all(hex(msg_value),
            '(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}'
            || '|(?:E0[AB].|E[1-9ABCEF][89AB].|ED[89].)(?:[89AB].)?|(?:C[2-9A-F]|D.)[89AB].|..'),
        lambda piece: if(try(decode(unhex(piece))) IS NULL, 'EFBFBD', piece)), '')))) AS value_text
FROM topic_messages
