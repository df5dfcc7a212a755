-- Messages with the members of their JSON object, last first. DuckDB would also take NaN and trailing commas,
-- and would respell numbers, which are therefore read as strings between two marks.
SELECT *,
    list_reverse(json_keys(object)) AS member_keys,
    list_reverse(json_extract(object, '$.*'))::VARCHAR[] AS member_json,
    list_reverse(list_transform(json_extract_string(array_to_string(list_transform(
        regexp_extract_all(object, '"(?:[^"\\]|\\.)*"|-?\d[\d.eE+-]*|[^"\d-]+'),
        lambda token: if(regexp_matches(token, '^[-\d]'), '"<number>' || token || '</number>"', token)), ''), '$.*'),
        lambda text: regexp_replace(text, '"?<number>(.*?)</number>"?', '\1', 'g'))) AS member_text
FROM (
    SELECT *, CASE
        WHEN json_valid(value_text) AND regexp_matches(value_text, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(value_text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
        THEN value_text END AS object
    FROM topic_texts
)
