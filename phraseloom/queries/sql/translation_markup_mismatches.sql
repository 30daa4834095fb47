SELECT sid, lang, tag, len(regexp_extract_all(text, '<' || tag || '[ />]'))::INT AS english_count,
    len(regexp_extract_all(translation, '<' || tag || '[ />]'))::INT AS translated_count
FROM (
    SELECT *, unnest(['uicontrol', 'wintitle', 'xref', 'filepath', 'codeph', 'menucascade']) AS tag
    FROM (${sentence_languages})
)
WHERE english_count <> translated_count
