WITH split AS (
    SELECT
        *,
        regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') AS quoting_ok,
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda raw: CASE
                WHEN raw LIKE '"%' THEN replace(substr(raw, 2, length(raw) - 2), '""', '"')
                ELSE nullif(raw, '')
            END
        ) AS fields
    FROM hr_csv_lines
    WHERE line_no <> 1
),
texts AS (
    SELECT
        *,
        CASE file_name
            WHEN 'departments.csv' THEN 2 WHEN 'employees.csv' THEN 5 WHEN 'salaries.csv' THEN 3
        END AS width,
        fields[1] AS id_text,
        CASE WHEN width <> 3 THEN fields[2] END AS name_text,
        CASE width WHEN 5 THEN fields[3] END AS department_text,
        CASE width WHEN 5 THEN fields[4] WHEN 3 THEN fields[2] END AS salary_text,
        CASE width WHEN 5 THEN fields[5] WHEN 3 THEN fields[3] END AS date_text
    FROM split
),
typed AS (
    SELECT
        *,
        try_cast(regexp_extract(id_text, '^-?[0-9]+$') AS BIGINT) AS id_value,
        try_cast(regexp_extract(department_text, '^-?[0-9]+$') AS BIGINT) AS department_value,
        try_cast(regexp_extract(salary_text, '^-?[0-9]+$') AS INTEGER) AS salary_value,
        CASE WHEN date_text NOT LIKE '0000%' THEN
            try_cast(regexp_extract(date_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE)
        END AS date_value,
        coalesce(
            quoting_ok AND len(fields) = width
            AND (id_text IS NULL) = (id_value IS NULL)
            AND (department_text IS NULL) = (department_value IS NULL)
            AND (salary_text IS NULL) = (salary_value IS NULL)
            AND (date_text IS NULL) = (date_value IS NULL),
            false
        ) AS sound
    FROM texts
)
SELECT
    line_id,
    delivery,
    file_name,
    NOT sound AS malformed,
    if(sound, id_value, NULL) AS id,
    if(sound, name_text, NULL) AS name,
    if(sound, department_value, NULL) AS department_id,
    if(sound, salary_value, NULL) AS salary,
    if(sound, date_value, NULL) AS record_date
FROM typed
